"""Live fetching against a fake tracker, and the JDBC metric sink against an
in-process database.  All tracker content here is made up for the test."""

import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from flowmetrics.schemas import METRICS, PROJECTS, SERVERS
from flowmetrics.sources import fetch
from flowmetrics.sources.fetch import fetch_issue_pages, fetch_projects
from flowmetrics.sources.jdbc import read_metrics_jdbc, write_metrics_jdbc

from .helpers import rows_of, ts


def _issue(key):
    return {"key": key, "fields": {"summary": f"Work on {key}", "status": {"name": "To Do"},
                                   "created": "2024-03-01T10:00:00.000+0000",
                                   "updated": "2024-03-02T10:00:00.000+0000"},
            "changelog": {"histories": []}}


def fake_tracker(issues_per_project):
    calls = []

    def transport(server, project, start_at, max_results):
        calls.append((server["server_id"], project, start_at))
        if project == "DOWN" or (project == "FLAKY" and start_at > 0):
            raise OSError("tracker unreachable")
        keys = issues_per_project.get(project, [])
        chunk = keys[start_at:start_at + max_results]
        return json.dumps({"startAt": start_at, "maxResults": max_results,
                           "total": len(keys), "issues": [_issue(k) for k in chunk]})
    return transport, calls


def test_fetch_pages_until_total(spark, tmp_path):
    servers = spark.createDataFrame([
        (1, "Acme", "ACTIVE", "https://t1.example", "bot", "T1"),
        (2, "Acme", "INACTIVE", "https://t2.example", "bot", "T2")], SERVERS)
    worklist = spark.createDataFrame(
        [(1, "AP"), (1, "AP"), (1, "EMPTY"), (1, "DOWN"), (1, "FLAKY"), (2, "OL")], PROJECTS)
    transport, _ = fake_tracker({"AP": [f"AP-{i}" for i in range(7)], "EMPTY": [],
                                 "FLAKY": [f"FL-{i}" for i in range(5)]})
    pages = fetch_issue_pages(servers, worklist, str(tmp_path / "landing"), transport=transport,
                              page_size=3, tasks=2)
    rows = pages.collect()
    assert sorted((r.project, r.startAt, r.total, len(r.issues)) for r in rows) == [
        ("AP", 0, 7, 3), ("AP", 3, 7, 3), ("AP", 6, 7, 1), ("EMPTY", 0, 0, 0)]
    assert len({r.fetched_at for r in rows if r.project == "AP"}) == 1
    keys = pages.select(F.explode("issues.key").alias("k")).collect()
    assert sorted(r.k for r in keys) == [f"AP-{i}" for i in range(7)]


def test_failed_calls_are_made_again_and_listed(spark, tmp_path):
    servers = spark.createDataFrame([(1, "Acme", "ACTIVE", "https://t1.example", "bot", "T1")], SERVERS)
    names = ["AP", "DOWN", "FLAKY", "PORTAL", 'The "new" shop']
    answer, _ = fake_tracker({"AP": [f"AP-{i}" for i in range(5)], "FLAKY": [f"FL-{i}" for i in range(5)], names[-1]: ["NS-1"]})
    log = str(tmp_path / "calls")

    def transport(server, project, start_at, max_results):
        with open(log, "a") as calls:
            calls.write(f"{project} {start_at}\n")
        with open(log) as calls:
            again = calls.read().count(f"{project} {start_at}\n") > 1
        if project == "AP" and start_at == 3 and not again:
            raise OSError("busy")
        return json.dumps({"errorMessages": ["no such project"]}) if project == "PORTAL" else answer(server, project, start_at, max_results)

    got = fetch_projects(servers, spark.createDataFrame([(1, n) for n in names], PROJECTS), str(tmp_path / "landing"),
                         transport=transport, page_size=3, tasks=2, tries=2)
    assert sorted((r.project, r.startAt) for r in got.pages.collect()) == [("AP", 0), ("AP", 3), (names[-1], 0)]
    assert sorted((r.project, r.startAt, r.tries, r.error) for r in got.failed.collect()) == [
        ("DOWN", 0, 2, "OSError: tracker unreachable"), ("FLAKY", 3, 2, "OSError: tracker unreachable"),
        ("PORTAL", 0, 2, "ValueError: the reply is no search result")]
    with open(log) as calls:
        assert sorted(calls.read().splitlines()) == sorted(
            ["AP 0", "AP 3", "AP 3", "DOWN 0", "DOWN 0", "FLAKY 0", "FLAKY 3", "FLAKY 3", "PORTAL 0", "PORTAL 0", f"{names[-1]} 0"])


def test_quotes_in_project_names(monkeypatch):
    asked = []

    def urlopen(request, timeout):
        asked.append(urllib.parse.parse_qs(urllib.parse.urlparse(request.full_url).query)["jql"][0])
        raise OSError("no network in tests")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    with pytest.raises(OSError):
        fetch.http_transport({"url": "https://t.example/", "username": "bot", "token_env": None}, 'a "b" \\ c', 0, 50)
    assert asked == [r'project = "a \"b\" \\ c"']


def test_stopped_export_leaves_the_old_rows(spark):
    url = "jdbc:derby:memory:flowmetrics_stopped;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [("Acme", "Hygiene:WIPMAX", None, "ana", None, "2", None, ts("2024-07-01 12:00:00"))]
    write_metrics_jdbc(spark.createDataFrame(rows, METRICS), url, "hygiene_metrics", props)
    broken = spark.createDataFrame(rows * 3, METRICS).repartition(3).withColumn("key1", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_metrics_jdbc(broken, url, "hygiene_metrics", props)
    assert rows_of(read_metrics_jdbc(spark, url, "hygiene_metrics", props).collect()) == rows_of(rows)


def test_metrics_to_database_round_trip(spark):
    url = "jdbc:derby:memory:flowmetrics_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [("Acme", "Hygiene:WIPMAX", None, "ana", None, "2", None, ts("2024-07-01 12:00:00")),
            (None, "Hygiene:LEADTIMEAVG", None, "None", "AP-6", "-3", None,
             ts("2024-07-01 12:00:00"))]
    metrics = spark.createDataFrame(rows, METRICS)
    write_metrics_jdbc(metrics, url, "hygiene_metrics", props)
    write_metrics_jdbc(metrics, url, "hygiene_metrics", props)
    back = read_metrics_jdbc(spark, url, "hygiene_metrics", props)
    assert [c.lower() for c in back.columns] == METRICS.fieldNames()
    assert rows_of(back.collect()) == rows_of(rows)
