"""Flattening, quarantine and text exports on one hand-written search page.

The page is made up for the test; its values carry tabs, newlines, commas,
a NULL assignee, ISO times with offsets and a description change."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import exports, flatten
from flowmetrics.plans import landing
from flowmetrics.schemas import SEARCH_RESPONSE

from .helpers import rows_of

ISSUE = {
    "key": "AP-9",
    "fields": {
        "project": {"key": "AP", "name": "Apollo"}, "issuetype": {"name": "Bug"},
        "summary": "\t Fix login, again \n", "status": {"name": "In Progress"},
        "priority": {"name": "High"}, "assignee": None,
        "creator": {"name": "ana", "displayName": "Ruiz, Ana"},
        "reporter": {"name": "bo", "displayName": "Bo"},
        "duedate": "2024-04-01", "resolution": None, "resolutiondate": None,
        "created": "2024-03-01T23:30:15.987-0800", "updated": "2024-03-10T02:30:00.000+0100"},
    "changelog": {"histories": [
        {"id": "901", "author": {"name": "ana"}, "created": "2024-03-02T08:00:00.500-0800",
         "items": [
             {"field": "Sprint", "from": None, "fromString": None, "to": "7", "toString": "S1"},
             {"field": "status", "from": "1", "fromString": "To Do", "to": "3",
              "toString": "In Progress"}]},
        {"id": "902", "author": {"name": "bo"}, "created": "2024-03-10T02:30:00.000+0100",
         "items": [{"field": "description", "from": None, "fromString": "", "to": None,
                    "toString": "a, b"}]}]},
}


def _pages(spark, issues, server_id=1, project="AP"):
    body = json.dumps({"startAt": 0, "maxResults": 50, "total": len(issues), "issues": issues})
    raw = spark.read.schema(SEARCH_RESPONSE).json(spark.sparkContext.parallelize([body]))
    return raw.select(F.lit(server_id).cast("bigint").alias("server_id"),
                      F.lit(project).alias("project"),
                      F.lit("2024-07-01 02:00:00").cast("timestamp_ntz").alias("fetched_at"),
                      "startAt", "maxResults", "total", "issues")


def t(text):
    return datetime.datetime.fromisoformat(text)


def test_issue_row(spark):
    rows = flatten.flatten_issues(_pages(spark, [ISSUE])).collect()
    assert rows_of(rows) == rows_of([
        (1, "AP", "AP-9", "In Progress", "None", "Fix login\\, again",
         t("2024-03-01 23:30:15"), t("2024-03-10 02:30:00"))])


def test_change_rows(spark):
    rows = flatten.flatten_changelog(_pages(spark, [ISSUE])).collect()
    assert rows_of(rows) == rows_of([
        (1, "AP", 901, "ana", "AP-9", t("2024-03-02 08:00:00"), "SPRINT", "None", "None",
         "7", "S1"),
        (1, "AP", 901, "ana", "AP-9", t("2024-03-02 08:00:00"), "STATUS", "To Do", "To Do",
         "3", "In Progress"),
        (1, "AP", 902, "bo", "AP-9", t("2024-03-10 02:30:00"), "DESCRIPTION", "", "", "None",
         "a\\, b"),
    ])


def test_lossless_keeps_values(spark):
    issue = flatten.flatten_issues(_pages(spark, [ISSUE]), lossless=True).collect()[0]
    assert issue.assignee is None and issue.summary == "\t Fix login, again \n"
    changes = flatten.flatten_changelog(_pages(spark, [ISSUE]), lossless=True).collect()
    sprint = [c for c in changes if c.field == "SPRINT"][0]
    assert sprint.from_id is None and sprint.from_text is None and sprint.to_id == "7"


def test_export_lines(spark):
    copies = _pages(spark, [ISSUE]).select("server_id", "project",
                                           F.explode("issues").alias("issue"))
    line = exports.issue_export_lines(copies).collect()[0].line
    assert line == ("  AP,AP-9,Bug,Fix login\\, again,In Progress,High,None,Ruiz\\, Ana,Bo,"
                    "2024-04-01,None,None,2024-03-01 23:30:15,2024-03-10 02:30:00")
    audit = sorted((r.history_index, r.item_index, r.line)
                   for r in exports.change_audit_lines(copies).collect())
    assert [a[2] for a in audit] == [
        "     2024-03-02 08:00:00:   ana changed SPRINT from None to S1",
        "     2024-03-02 08:00:00:   ana changed STATUS from To Do to In Progress",
        "     2024-03-10 02:30:00:   bo changed DESCRIPTION",
    ]
    assert [a[:2] for a in audit] == [(1, 1), (1, 2), (2, 1)]


def test_escape_then_cut(spark):
    issue = json.loads(json.dumps(ISSUE))
    issue["changelog"]["histories"][0]["items"][1]["toString"] = "x" * 499 + ",y"
    rows = flatten.flatten_changelog(_pages(spark, [issue])).collect()
    status = [r for r in rows if r.field == "STATUS"][0]
    assert status.to_text == "x" * 499 + "\\"


@pytest.mark.parametrize("created", ["2024-03-01T23:30:15", "2024-03-01T23:30:15Z",
                                     "2024-02-30T10:00:00.000+0000", "2024-03-01", ""])
def test_malformed_time_is_quarantined(spark, created):
    issue = json.loads(json.dumps(ISSUE))
    issue["fields"]["created"] = created
    copies = _pages(spark, [issue]).select("server_id", "project",
                                           F.explode("issues").alias("issue"))
    issues = landing.landed_issue_rows(copies)
    bad = landing.quarantine(issues, landing.landed_change_rows(copies)).collect()
    assert [(r.kind, list(r.reasons)) for r in bad] == [("issue", ["bad_time"])]
    assert landing.valid_issue_rows(issues).count() == 0


def test_width_and_id_rules_are_quarantined(spark):
    issue = json.loads(json.dumps(ISSUE))
    issue["fields"]["assignee"] = {"name": "z", "displayName": "z" * 51}
    issue["changelog"]["histories"][1]["id"] = "abc"
    issue["changelog"]["histories"][0]["author"] = None
    copies = _pages(spark, [issue]).select("server_id", "project",
                                           F.explode("issues").alias("issue"))
    bad = landing.quarantine(landing.landed_issue_rows(copies),
                             landing.landed_change_rows(copies)).collect()
    got = sorted((r.kind, r.history_index, r.item_index, tuple(r.reasons)) for r in bad)
    assert got == [
        ("change", 1, 1, ("null_author",)),
        ("change", 1, 2, ("null_author",)),
        ("change", 2, 1, ("bad_change_id",)),
        ("issue", None, None, ("too_long",)),
    ]


def test_empty_changelog_keeps_issue(spark):
    issue = json.loads(json.dumps(ISSUE))
    issue["changelog"] = {"histories": []}
    pages = _pages(spark, [issue])
    assert flatten.flatten_issues(pages).count() == 1
    assert flatten.flatten_changelog(pages).count() == 0
