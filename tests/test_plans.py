"""Plan shape: filters reach the scan, the registry is broadcast, top-k is
limited per partition before the shuffle, the change log is scanned once,
and no Python runs in any metric."""

import os

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import metrics as m
from flowmetrics.plans import jobs
from flowmetrics.plans.store import TrackerStore

from .helpers import rows_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_stale_issues_plan(spark, root):
    df = jobs.stale_issues(spark, root)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(updated_at), LessThan(updated_at" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lead_times_scans_change_log_once(spark, root):
    plan = _plan(jobs.lead_times(spark, root))
    assert plan.count("change_rows.parquet") == 1
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_rework_filter_reaches_scan(spark, root):
    plan = _plan(jobs.rework_issues(spark, root))
    assert "GreaterThanOrEqual(changed_at" in plan


def test_metric_store_has_no_python(spark, root):
    plan = _plan(jobs.compute_metric_store(spark, root))
    assert "Python" not in plan


def test_page_key_scan_reads_only_keys(spark, root):
    plan = _plan(jobs.page_gaps(spark, root))
    assert "changelog" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [jobs.flatten_issues, jobs.flatten_issues_lossless,
                                 jobs.latest_page_issues, jobs.stray_pages])
def test_issue_jobs_skip_changelogs(spark, root, job):
    assert "changelog" not in _plan(job(spark, root))


def test_refresh_flattens_changelogs_once(spark, data_dir, monkeypatch):
    flattened, write = [], TrackerStore._load

    def watch(store, name, rows, replaced):
        if "Generate posexplode" in _optimized(rows):
            flattened.append(name)
        write(store, name, rows, replaced)

    monkeypatch.setattr(TrackerStore, "_load", watch)
    jobs.refresh_all(spark, os.path.join(data_dir, "sf0.001"))
    assert flattened == ["changes"]


def test_metrics_read_issues_and_changes_once(spark, root):
    read = []

    def scan(plan):
        read.extend(name for name in ("issue_rows", "change_rows") for _ in range(plan.count(f"{name}.parquet")))

    scan(_plan(m.served_issues(*jobs._issues_changes_servers(spark, root), "2024-07-01 12:00:00")))
    scan(_plan(jobs.compute_metric_store(spark, root)))
    assert sorted(read) == ["change_rows", "issue_rows"]


def test_lead_times_drop_other_issues_changes_before_the_shuffle(spark, root):
    scan = _plan(jobs.lead_times(spark, root)).split("change_rows.parquet")[0]
    below_shuffle = scan[scan.rindex("Exchange hashpartitioning"):]
    assert "BroadcastHashJoin" in below_shuffle


def test_distinct_changes_shuffle_texts_only_of_rows_that_may_repeat(spark, root):
    plan = _plan(jobs.distinct_change_rows(spark, root))
    shuffled = next(part for part in plan.split("Exchange hashpartitioning(")[1:] if "to_text" in part.split(")")[0])
    assert "BroadcastHashJoin" in shuffled.split("change_rows.parquet")[0]


def test_shared_scan_gives_what_the_single_metrics_give(spark, root):
    now, tables = "2024-07-01 12:00:00", jobs._issues_changes_servers(spark, root)
    issues, changes, servers = tables
    single = {
        m.WIPMAX: (m.wip_leaders(issues, servers), None, "wip_count"),
        m.REWORK: (m.rework_issues(issues, changes, servers, now), "issue_key", m.metric_time_text("updated_at")),
        m.LONG_RUNNING: (m.long_running_issues(issues, servers, now), "issue_key", m.metric_time_text("created_at")),
        m.STALE: (m.stale_issues(issues, servers, now), "issue_key", m.metric_time_text("updated_at")),
        m.LEAD_TIME: (m.lead_times(issues, changes, servers, now), "issue_key", "lead_days")}
    together = m.all_metrics(*tables, now)
    for metric, (rows, key, value) in single.items():
        want = m.to_metric_rows(rows, metric, F.col(key) if key else None, F.col(value) if isinstance(value, str) else value, None, now)
        columns = ["customer", "metric", "key1", "key2", "value1"]
        got = together.where(F.col("metric") == metric).select(*columns)
        assert rows_of(got.collect()) == rows_of(want.select(*columns).collect())
