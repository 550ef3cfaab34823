"""A run from captured tracker replies replaces only what was fetched completely.

Replies and rows are made up for the test."""

import datetime
import json

from flowmetrics.operators.fetches import failed_fetches
from flowmetrics.plans.refresh import refresh_from_replies
from flowmetrics.plans.store import TrackerStore
from flowmetrics.schemas import CHANGES, ISSUES, PROJECTS, REPLIES, SERVERS

from .helpers import rows_of
from .test_ingestion_fixture import ISSUE

NOW = datetime.datetime(2024, 7, 1, 8)


def _reply(project, start, keys, total, status=200, attempt=1, cut=None):
    body = json.dumps({"startAt": start, "maxResults": 1, "total": total,
                       "issues": [ISSUE | {"key": k} for k in keys]})
    return (1, project, start, attempt, NOW, status, body[:cut])


def test_outcomes(spark, tmp_path):
    names = ["ALL", "EMPTY", "GAP", "LOST", "SILENT"]
    replies = [
        _reply("ALL", 0, ["ALL-1"], 2, cut=60), _reply("ALL", 0, ["ALL-1"], 2, attempt=2),
        _reply("ALL", 1, ["ALL-2"], 2), _reply("ALL", 1, ["ALL-2"], 2), _reply("ALL", 2, [], 2),
        _reply("EMPTY", 0, [], 0),
        _reply("GAP", 0, ["GAP-1"], 2), _reply("GAP", 1, ["GAP-2"], 2, status=503),
        (1, "LOST", 0, 1, NOW, 200, "<html>Sign in</html>"), (1, "LOST", 0, 2, NOW, 200, None)]
    issues = [(1, p, f"{p}-7", "Done", "ana", "Text", NOW, NOW) for p in names]
    servers = spark.createDataFrame([(1, "Zeta", "ACTIVE", "u", "n", "T")], SERVERS)
    store = TrackerStore(spark, str(tmp_path / "store"))
    args = (servers, spark.createDataFrame([(1, p) for p in names], PROJECTS),
            spark.createDataFrame(replies, REPLIES), store, "2024-07-01 12:00:00", str(tmp_path / "work"),
            spark.createDataFrame(issues, ISSUES), spark.createDataFrame([], CHANGES))
    got = refresh_from_replies(spark, *args).collect()
    assert rows_of(got) == rows_of([
        (1, "ALL", "replaced", 1, 2, 0, 6), (1, "EMPTY", "emptied", 1, 0, 0, 0),
        (1, "GAP", "incomplete", 1, 1, 0, 0), (1, "LOST", "failed", 1, 1, 0, 0),
        (1, "SILENT", "failed", 1, 1, 0, 0)])
    missing = failed_fetches(args[2], args[1]).collect()
    assert rows_of(missing) == rows_of([(1, "GAP", 1, 1, 503), (1, "LOST", 0, 2, 200), (1, "SILENT", 0, 0, None)])
    stored = rows_of(store.read("issues").collect())
    refresh_from_replies(spark, *args)
    assert rows_of(store.read("issues").collect()) == stored
