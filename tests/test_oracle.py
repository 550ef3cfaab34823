"""Every job with a check SQL statement must return exactly the rows
DuckDB computes from the same Parquet tables."""

import os

import duckdb
import pytest

from flowmetrics.operators import changes as ch
from flowmetrics.operators import fetches as fe
from flowmetrics.operators import flatten as fl
from flowmetrics.operators import metrics as m
from flowmetrics.operators import quality as q
from flowmetrics.operators import reports as rp
from flowmetrics.plans import jobs
from flowmetrics.plans import landing as ld
from flowmetrics.schemas import TABLES
from flowmetrics.sources import registry
from flowmetrics.sources.tables import read_table

from .helpers import rows_of

CASES = {
    "active_servers": (jobs.active_servers, registry.ACTIVE_SERVERS_SQL),
    "invalid_servers": (jobs.invalid_servers, registry.INVALID_SERVERS_SQL),
    "customer_spellings": (jobs.customer_spellings, registry.CUSTOMER_SPELLINGS_SQL),
    "build_summary_report": (jobs.build_summary_report, rp.SUMMARY_REPORT_SQL),
    "stream_issue_snapshot": (jobs.stream_issue_snapshot, ld.LOAD_ISSUE_SNAPSHOT_SQL),
    "stream_change_log": (jobs.stream_change_log, ld.LOAD_CHANGE_LOG_SQL),
    "project_worklist": (jobs.project_worklist, fe.PROJECT_WORKLIST_SQL),
    "wip_counts": (jobs.wip_counts, m.WIP_COUNTS_SQL),
    "wip_leaders": (jobs.wip_leaders, m.WIP_LEADERS_SQL),
    "stale_issues": (jobs.stale_issues, m.STALE_ISSUES_SQL),
    "all_stale_issues": (jobs.all_stale_issues, m.ALL_STALE_ISSUES_SQL),
    "long_running_issues": (jobs.long_running_issues, m.LONG_RUNNING_ISSUES_SQL),
    "all_long_running_issues": (jobs.all_long_running_issues, m.ALL_LONG_RUNNING_ISSUES_SQL),
    "issue_milestones": (jobs.issue_milestones, ch.ISSUE_MILESTONES_SQL),
    "sprint_entries": (jobs.sprint_entries, ch.SPRINT_ENTRIES_SQL),
    "reopen_counts": (jobs.reopen_counts, ch.REOPEN_COUNTS_SQL),
    "flatten_issues": (jobs.flatten_issues, fl.FLATTEN_ISSUES_SQL),
    "flatten_changelog": (jobs.flatten_changelog, fl.FLATTEN_CHANGELOG_SQL),
    "flatten_issues_lossless": (jobs.flatten_issues_lossless, fl.FLATTEN_ISSUES_LOSSLESS_SQL),
    "flatten_changelog_lossless": (jobs.flatten_changelog_lossless,
                                   fl.FLATTEN_CHANGELOG_LOSSLESS_SQL),
    "latest_page_issues": (jobs.latest_page_issues, fe.LATEST_PAGE_ISSUES_SQL),
    "page_gaps": (jobs.page_gaps, fe.PAGE_GAPS_SQL),
    "stray_pages": (jobs.stray_pages, fe.STRAY_PAGES_SQL),
    "compare_landed_vs_stored": (jobs.compare_landed_vs_stored,
                                 fe.COMPARE_LANDED_VS_STORED_SQL),
    "unloaded_projects": (jobs.unloaded_projects, fe.UNLOADED_PROJECTS_SQL),
    "load_issue_snapshot": (jobs.load_issue_snapshot, ld.LOAD_ISSUE_SNAPSHOT_SQL),
    "load_change_log": (jobs.load_change_log, ld.LOAD_CHANGE_LOG_SQL),
    "quarantine_page_rows": (jobs.quarantine_page_rows, ld.QUARANTINE_PAGE_ROWS_SQL),
    "validate_issue_rows": (jobs.validate_issue_rows, q.VALIDATE_ISSUE_ROWS_SQL),
    "validate_change_rows": (jobs.validate_change_rows, q.VALIDATE_CHANGE_ROWS_SQL),
    "validate_metric_store": (jobs.validate_metric_store, q.VALIDATE_METRIC_STORE_SQL),
    "distinct_change_rows": (jobs.distinct_change_rows, q.DISTINCT_CHANGE_ROWS_SQL),
    "orphan_changes": (jobs.orphan_changes, q.ORPHAN_CHANGES_SQL),
    "reused_issue_keys": (jobs.reused_issue_keys, q.REUSED_ISSUE_KEYS_SQL),
    "project_name_mismatches": (jobs.project_name_mismatches, q.PROJECT_NAME_MISMATCHES_SQL),
    "report_stale": (jobs.report_stale, rp.REPORT_STALE_SQL),
    "report_rework": (jobs.report_rework, rp.REPORT_REWORK_SQL),
    "report_long_running": (jobs.report_long_running, rp.REPORT_LONG_RUNNING_SQL),
    "report_long_running_formatted": (jobs.report_long_running_formatted,
                                      rp.REPORT_LONG_RUNNING_FORMATTED_SQL),
    "report_lead_time": (jobs.report_lead_time, rp.REPORT_LEAD_TIME_SQL),
    "report_wip": (jobs.report_wip, rp.REPORT_WIP_SQL),
    "customer_report_groups": (jobs.customer_report_groups, rp.CUSTOMER_REPORT_GROUPS_SQL),
    "current_metric_run": (jobs.current_metric_run, rp.CURRENT_METRIC_RUN_SQL),
    "metric_counts_per_customer": (jobs.metric_counts_per_customer,
                                   rp.METRIC_COUNTS_PER_CUSTOMER_SQL),
}

# The regular tables and the small copy with nulls, repeated rows and keys.
TABLE_SETS = ["sf0.001", "odd"]


def _duck(root):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(root, "issue_pages.parquet")):
        pytest.skip(f"no table set {request.param}")
    return root, _duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_sql(spark, table_set, name):
    root, con = table_set
    job, sql = CASES[name]
    got = rows_of(job(spark, root).collect())
    expected = rows_of(con.execute(sql).fetchall())
    assert got == expected


def test_refresh_stores_the_metrics_of_the_loaded_tables(spark, table_set):
    root, _ = table_set
    loaded = (jobs.load_issue_snapshot(spark, root), jobs.load_change_log(spark, root))
    expected = m.all_metrics(*loaded, read_table(spark, root, "tracker_servers"), jobs.DEFAULT_AS_OF)
    assert rows_of(jobs.refresh_all(spark, root).collect()) == rows_of(expected.collect())


def test_report_sections_are_ordered_by_customer_nulls_first(spark, table_set):
    root, _ = table_set
    customers = [r.customer for r in jobs.report_lead_time(spark, root).collect()]
    keyed = [(c is not None, c or "") for c in customers]
    assert keyed == sorted(keyed)


def test_lead_time_quantiles_are_within_rank_tolerance(spark, table_set):
    import math

    root, _ = table_set
    lt = jobs.lead_times(spark, root).where("lead_days IS NOT NULL").collect()
    groups = {}
    for r in lt:
        key = None if r.customer is None else r.customer.rstrip(" ").lower()
        groups.setdefault(key, []).append(r.lead_days)
    result = jobs.lead_time_quantiles(spark, root).collect()
    assert len(result) == len(groups)
    for r in result:
        key = None if r.customer is None else r.customer.rstrip(" ").lower()
        values = sorted(groups[key])
        n = len(values)
        assert r.lead_issues == n
        for quantile, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(quantile * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tol
