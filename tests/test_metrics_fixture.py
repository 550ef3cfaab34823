"""The five metrics on a hand-built tracker state that exercises day
thresholds, ties, NULL customers, case variants, reused keys, PHASE changes
that look like statuses, and lead times that are negative or missing.

All names and rows are made up for the test."""

import pytest

from flowmetrics.operators import metrics as m
from flowmetrics.operators.reports import metric_counts_per_customer
from flowmetrics.schemas import CHANGES, ISSUES, METRICS, SERVERS

from .helpers import rows_of, ts

AS_OF = "2024-03-31 12:00:00"

SERVER_ROWS = [
    (1, "Acme", "ACTIVE"), (2, "Acme", "INACTIVE"), (3, "Birch", "ACTIVE"), (4, None, "ACTIVE"),
]

ISSUE_ROWS = [
    (1, "AP-1", "To Do", "ana", "2024-01-05 09:00:00", "2024-02-01 09:00:00"),
    (1, "AP-2", "In Progress", "ana", "2024-02-10 09:00:00", "2024-03-01 09:00:00"),
    (1, "AP-3", "To Do", "bo", "2024-02-11 09:00:00", "2024-03-01 09:00:00"),
    (1, "AP-4", "In Progress", "ana", "2024-03-26 23:59:59", "2024-03-30 10:00:00"),
    (1, "AP-5", "In Review", "bo", "2024-01-01 09:00:00", "2024-01-02 09:00:00"),
    (1, "AP-6", "Done", "bo", "2024-02-20 09:00:00", "2024-03-20 00:01:00"),
    (1, "AP-7", "Done", "cy", "2024-02-01 09:00:00", "2024-03-01 00:00:00"),
    (1, "AP-8", "Done", "cy", "2024-02-01 09:00:00", "2024-02-29 23:59:59"),
    (2, "OL-1", "In Progress", "None", "2024-01-20 09:00:00", "2024-02-15 09:00:00"),
    (3, "AP-4", "To Do", "di", "2024-03-01 09:00:00", "2024-03-17 23:59:59"),
    (3, "BI-1", "In Progress", "di", "2024-03-01 09:00:00", "2024-03-18 00:00:00"),
    (3, "BI-2", "In Progress", "ed", "2024-03-27 00:00:00", "2024-03-29 09:00:00"),
    (3, "BI-3", "Done", "ed", "2024-03-01 09:00:00", "2024-03-25 09:00:00"),
    (4, "NN-1", "IN PROGRESS", "None", "2024-03-10 09:00:00", "2024-03-10 09:00:00"),
]

HISTORY_ROWS = [
    (1, "AP-4", "2024-03-28 10:00:00", "STATUS", "Done", "In Progress"),
    (1, "AP-4", "2024-03-30 10:00:00", "STATUS", "Done", "In Progress"),
    (1, "AP-6", "2024-03-01 09:00:00", "SPRINT", "", "S1"),
    (1, "AP-6", "2024-03-05 09:00:00", "SPRINT", "S1", ""),
    (1, "AP-6", "2024-03-10 23:59:00", "SPRINT", "", "S2"),
    (1, "AP-6", "2024-03-12 09:00:00", "SPRINT", "S2", "S3"),
    (1, "AP-6", "2024-03-15 09:00:00", "STATUS", "In Progress", "Done"),
    (1, "AP-6", "2024-03-17 00:00:00", "STATUS", "Done", "In Progress"),
    (1, "AP-6", "2024-03-20 00:01:00", "STATUS", "In Progress", "Done"),
    (1, "AP-7", "2024-02-20 09:00:00", "SPRINT", "None", "S1"),
    (1, "AP-7", "2024-03-01 00:00:00", "STATUS", "In Progress", "Done"),
    (3, "BI-1", "2024-03-16 23:59:59", "STATUS", "Done", "In Progress"),
    (3, "BI-2", "2024-03-29 09:00:00", "PHASE", "Done", "In Progress"),
    (3, "BI-3", "2024-03-22 09:00:00", "STATUS", "In Progress", "Done"),
    (3, "BI-3", "2024-03-25 09:00:00", "SPRINT", "", "S9"),
]

N = None
EXPECTED = [
    ("Hygiene:WIPMAX", "Acme", "ana", N, "2", N),
    ("Hygiene:WIPMAX", "Birch", "di", N, "1", N),
    ("Hygiene:WIPMAX", N, "None", N, "1", N),
    ("Hygiene:ISSUESREQUIRINGREWORK", "Acme", "ana", "AP-4", "2024-03-30 10:00:00.0000000", N),
    ("Hygiene:ISSUESREQUIRINGREWORK", "Acme", "bo", "AP-6", "2024-03-20 00:01:00.0000000", N),
    ("Hygiene:ISSUESREQUIRINGREWORK", "Birch", "di", "AP-4", "2024-03-17 23:59:59.0000000", N),
    ("Hygiene:ISSUESREQUIRINGREWORK", "Birch", "ed", "BI-2", "2024-03-29 09:00:00.0000000", N),
    ("Hygiene:ISSUESTAKINGNDAYS", "Acme", "None", "OL-1", "2024-01-20 09:00:00.0000000", "71"),
    ("Hygiene:ISSUESTAKINGNDAYS", "Acme", "ana", "AP-2", "2024-02-10 09:00:00.0000000", "50"),
    ("Hygiene:ISSUESTAKINGNDAYS", "Acme", "ana", "AP-4", "2024-03-26 23:59:59.0000000", "5"),
    ("Hygiene:ISSUESTAKINGNDAYS", "Birch", "di", "BI-1", "2024-03-01 09:00:00.0000000", "30"),
    ("Hygiene:ISSUESTAKINGNDAYS", N, "None", "NN-1", "2024-03-10 09:00:00.0000000", "21"),
    ("Hygiene:ISSUESNOTUPDATEDNDAYS", "Acme", "ana", "AP-1", "2024-02-01 09:00:00.0000000", "59"),
    ("Hygiene:ISSUESNOTUPDATEDNDAYS", "Acme", "None", "OL-1", "2024-02-15 09:00:00.0000000", "45"),
    ("Hygiene:ISSUESNOTUPDATEDNDAYS", "Acme", "ana", "AP-2", "2024-03-01 09:00:00.0000000", "30"),
    ("Hygiene:ISSUESNOTUPDATEDNDAYS", "Birch", "di", "AP-4", "2024-03-17 23:59:59.0000000", "14"),
    ("Hygiene:ISSUESNOTUPDATEDNDAYS", N, "None", "NN-1", "2024-03-10 09:00:00.0000000", "21"),
    ("Hygiene:LEADTIMEAVG", "Acme", "bo", "AP-6", "10", N),
    ("Hygiene:LEADTIMEAVG", "Birch", "ed", "BI-3", "-3", N),
]


@pytest.fixture(scope="module")
def tables(spark):
    servers = spark.createDataFrame(
        [(s, c, st, None, None, None) for s, c, st in SERVER_ROWS], SERVERS)
    issues = spark.createDataFrame(
        [(s, "P", k, st, a, f"Work on {k}", ts(c), ts(u)) for s, k, st, a, c, u in ISSUE_ROWS]
        # A repeated row must not count twice anywhere.
        + [(1, "P", "AP-2", "In Progress", "ana", "Work on AP-2", ts("2024-02-10 09:00:00"),
            ts("2024-03-01 09:00:00"))],
        ISSUES)
    history = spark.createDataFrame(
        [(s, "P", i, "dev", k, ts(t), f, fr, fr, (to or "").lower(), to)
         for i, (s, k, t, f, fr, to) in enumerate(HISTORY_ROWS)],
        CHANGES)
    return issues, history, servers


def test_metric_store_rows(tables):
    issues, history, servers = tables
    got = m.all_metrics(issues, history, servers, AS_OF)
    assert got.columns == ["customer", "metric", "submetric", "key1", "key2", "value1",
                           "value2", "computed_at"]
    rows = got.collect()
    assert all(r.submetric is None and str(r.computed_at) == AS_OF for r in rows)
    assert rows_of((r.metric, r.customer, r.key1, r.key2, r.value1, r.value2) for r in rows) \
        == rows_of(EXPECTED)


def test_missing_lead_time_stays_in_typed_result(tables):
    lt = {r.issue_key: r for r in m.lead_times(*tables, AS_OF).collect()}
    assert set(lt) == {"AP-6", "AP-7", "BI-3"}
    assert lt["AP-7"].lead_days is None and lt["AP-7"].sprint_entered_at is None
    assert lt["AP-6"].lead_days == 10 and lt["BI-3"].lead_days == -3


def test_none_counts_as_no_sprint_when_asked(tables):
    lt = {r.issue_key: r.lead_days
          for r in m.lead_times(*tables, AS_OF, none_is_empty=True).collect()}
    assert lt["AP-7"] == 10


def test_strict_rework_drops_key_only_matches(tables):
    loose = {(r.server_id, r.issue_key) for r in m.rework_issues(*tables, AS_OF).collect()}
    strict = {(r.server_id, r.issue_key)
              for r in m.rework_issues(*tables, AS_OF, strict=True).collect()}
    assert loose - strict == {(3, "AP-4"), (3, "BI-2")}
    assert strict <= loose


def test_wip_top_parameter_keeps_exactly_top_rows(tables):
    issues, _, servers = tables
    rows = m.wip_leaders(issues, servers, top=2).collect()
    birch = sorted((r.assignee, r.wip_count) for r in rows if r.customer == "Birch")
    assert birch == [("di", 1), ("ed", 1)]


def test_thresholds_are_parameters(tables):
    issues, _, servers = tables
    rows = m.stale_issues(issues, servers, AS_OF, top=10, min_days=15).collect()
    assert "AP-4" not in {r.issue_key for r in rows if r.server_id == 3}
    rows = m.long_running_issues(issues, servers, AS_OF, top=10, min_days=6).collect()
    assert "AP-4" not in {r.issue_key for r in rows if r.server_id == 1}


def test_lead_time_summaries(tables):
    average = rows_of(m.avg_lead_time_per_customer(*tables, AS_OF).collect())
    assert average == rows_of([("Acme", 1, 10.0), ("Birch", 1, -3.0)])
    top = m.top_lead_times(*tables, AS_OF).select("customer", "issue_key", "lead_days").collect()
    assert rows_of(top) == rows_of([("Acme", "AP-6", 10), ("Birch", "BI-3", -3)])
    weeks = m.lead_time_by_week(*tables, AS_OF).collect()
    assert {(r.customer, str(r.week_start), r.lead_issues, r.avg_lead_days) for r in weeks} == {
        ("Acme", "2024-03-18", 1, 10.0), ("Birch", "2024-03-18", 1, -3.0)}


def test_a_customer_has_one_spelling_in_all_rows(spark):
    servers = spark.createDataFrame(
        [(1, "Acme", "ACTIVE", None, None, None), (2, "acme ", "ACTIVE", None, None, None)], SERVERS)
    # "bo" works only on the server with the larger spelling.
    issues = spark.createDataFrame(
        [(s, "P", k, "In Progress", a, "Work", ts("2024-03-01 09:00:00"), ts("2024-03-02 09:00:00"))
         for s, k, a in [(1, "A-1", "ana"), (2, "B-1", "bo"), (2, "B-2", "bo")]], ISSUES)
    counts = {(r.customer, r.assignee, r.wip_count) for r in m.wip_counts(issues, servers).collect()}
    assert counts == {("Acme", "ana", 1), ("Acme", "bo", 2)}
    assert [tuple(r) for r in m.wip_leaders(issues, servers).collect()] == [("Acme", "bo", 2)]
    run = ts("2024-03-31 12:00:00")
    store = spark.createDataFrame(
        [("Acme", m.STALE, None, "ana", "A-1", "x", None, run), ("acme ", m.WIPMAX, None, "bo", None, "2", None, run)],
        METRICS)
    assert {tuple(r) for r in metric_counts_per_customer(store).collect()} == {
        ("Acme", m.STALE, 1), ("Acme", m.WIPMAX, 1)}
