"""Named jobs over a data root.

Each function takes ``(spark, root)``, reads the tables it needs from
``root`` (``<root>/<table>.parquet``) with explicit schemas, and returns a
DataFrame.  They are the entry points a scheduler or ``spark-submit``
wrapper calls; the operators they compose live in ``flowmetrics.operators``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowmetrics import DEFAULT_AS_OF
from flowmetrics.operators import changes as ch
from flowmetrics.operators import exports as ex
from flowmetrics.operators import fetches as fe
from flowmetrics.operators import flatten as fl
from flowmetrics.operators import flow as fw
from flowmetrics.operators import metrics as m
from flowmetrics.operators import quality as q
from flowmetrics.operators import reports as rp
from flowmetrics.plans import landing as ld
from flowmetrics.plans import repair
from flowmetrics.plans.refresh import land_once, rebuild, refresh, refresh_from_replies
from flowmetrics.plans.store import TrackerStore
from flowmetrics.schemas import PAGES, PAGES_OF_CHANGES, PAGES_WITHOUT_CHANGES
from flowmetrics.session import new_run_dir
from flowmetrics.sources import registry
from flowmetrics.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ registry

def active_servers(spark: SparkSession, root: str) -> DataFrame:
    """Servers marked for loading."""
    return registry.active_servers(_t(spark, root, "tracker_servers"))


def project_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Every configured project of every active server, once."""
    return registry.project_worklist(_t(spark, root, "tracker_servers"),
                                     _t(spark, root, "tracker_projects"))


def invalid_servers(spark: SparkSession, root: str) -> DataFrame:
    """Active servers whose registry entry is unusable, with reasons."""
    return registry.invalid_servers(_t(spark, root, "tracker_servers"))


def customer_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Customers spelled more than one way in the registry."""
    return registry.customer_spellings(_t(spark, root, "tracker_servers"))


# ------------------------------------------------------------------- metrics

def _issues_servers(spark, root):
    return _t(spark, root, "issue_rows"), _t(spark, root, "tracker_servers")


def _issues_changes_servers(spark, root):
    return (_t(spark, root, "issue_rows"), _t(spark, root, "change_rows"),
            _t(spark, root, "tracker_servers"))


def wip_counts(spark: SparkSession, root: str) -> DataFrame:
    """In Progress counts per (customer, assignee)."""
    return m.wip_counts(*_issues_servers(spark, root)).select(
        "customer", "assignee", "wip_count")


def wip_leaders(spark: SparkSession, root: str, top: int = 1) -> DataFrame:
    """Per customer, the assignee holding the most In Progress issues."""
    return m.wip_leaders(*_issues_servers(spark, root), top=top)


def stale_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the three stalest open issues (14+ days untouched)."""
    return m.stale_issues(*_issues_servers(spark, root), as_of)


def all_stale_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every open issue untouched for 14+ days."""
    return m.stale_issues(*_issues_servers(spark, root), as_of, all_rows=True)


def long_running_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the three earliest-created In Progress issues 5+ days old."""
    return m.long_running_issues(*_issues_servers(spark, root), as_of)


def all_long_running_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
                            ) -> DataFrame:
    """Every In Progress issue created 5+ days ago."""
    return m.long_running_issues(*_issues_servers(spark, root), as_of, all_rows=True)


def rework_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues reopened within the last 14 days (key-only matching)."""
    return m.rework_issues(*_issues_changes_servers(spark, root), as_of)


def rework_issues_strict(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues reopened by a STATUS change on their own server within 14 days."""
    return m.rework_issues(*_issues_changes_servers(spark, root), as_of, strict=True)


def lead_times(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sprint-entry-to-done days for recently updated Done issues."""
    return m.lead_times(*_issues_changes_servers(spark, root), as_of)


def lead_times_none_is_empty(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
                             ) -> DataFrame:
    """Lead times where a 'None' or NULL sprint counts as no sprint."""
    return m.lead_times(*_issues_changes_servers(spark, root), as_of, none_is_empty=True)


def avg_lead_time_per_customer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
                               ) -> DataFrame:
    """Average lead time per customer."""
    return m.avg_lead_time_per_customer(*_issues_changes_servers(spark, root), as_of)


def top_lead_times(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the three longest lead times."""
    return m.top_lead_times(*_issues_changes_servers(spark, root), as_of)


def lead_time_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile lead time per customer."""
    return m.lead_time_quantiles(*_issues_changes_servers(spark, root), as_of)


def lead_time_by_week(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly lead-time trend per customer."""
    return m.lead_time_by_week(*_issues_changes_servers(spark, root), as_of)


def compute_metric_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All five metrics in the store's long form (not written)."""
    return m.all_metrics(*_issues_changes_servers(spark, root), as_of)


# ---------------------------------------------------------------- change log

def issue_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Latest sprint entry and completion per issue in the change log."""
    return ch.issue_milestones(_t(spark, root, "change_rows"))


def sprint_entries(spark: SparkSession, root: str) -> DataFrame:
    """Changes that put an issue into a sprint from no sprint."""
    return ch.sprint_entries(_t(spark, root, "change_rows"))


def reopen_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per issue, change groups that reopened it and when last."""
    return ch.reopen_counts(_t(spark, root, "change_rows"))


def cumulative_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues per customer and status at the end of every day."""
    return fw.cumulative_flow(*_issues_changes_servers(spark, root), as_of)


def time_in_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long each customer's issues stood in each status."""
    return fw.time_in_status(*_issues_changes_servers(spark, root), as_of)


def hygiene_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's hygiene figures week by week, from the change log."""
    return fw.hygiene_history(*_issues_changes_servers(spark, root), as_of)


def reopen_rate_per_customer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each customer's recently completed issues that were reopened."""
    return fw.reopen_rate_per_customer(*_issues_changes_servers(spark, root), as_of)


def sprint_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Issues entered, completed and carried over per project and sprint."""
    return fw.sprint_outcomes(_t(spark, root, "change_rows"))


# ------------------------------------------------------------ landed pages

def _pages(spark, root, schema=PAGES_WITHOUT_CHANGES):
    return read_table(spark, root, "issue_pages", schema)


def _registry_pages(spark, root, schema=PAGES):
    return (_t(spark, root, "tracker_servers"), _t(spark, root, "tracker_projects"),
            _pages(spark, root, schema))


def _worklist(spark, root):
    return registry.project_worklist(_t(spark, root, "tracker_servers"),
                                     _t(spark, root, "tracker_projects"))


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every landed issue as a stored issue row (loader's text and time rules)."""
    return fl.flatten_issues(_pages(spark, root))


def flatten_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every landed changelog item as a stored change row."""
    return fl.flatten_changelog(_pages(spark, root, PAGES_OF_CHANGES))


def flatten_issues_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Every landed issue, values kept exactly as landed."""
    return fl.flatten_issues(_pages(spark, root), lossless=True)


def flatten_changelog_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Every landed changelog item, values kept exactly as landed."""
    return fl.flatten_changelog(_pages(spark, root, PAGES_OF_CHANGES), lossless=True)


def latest_page_issues(spark: SparkSession, root: str) -> DataFrame:
    """The issues of each worklist project's latest fetch, once each."""
    return fe.latest_page_issues(_pages(spark, root), _worklist(spark, root))


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fetches whose landed issues do not add up to the reported total."""
    return fe.page_gaps(_pages(spark, root))


def stray_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetches of projects that are not on the worklist, with the reason."""
    return fe.stray_pages(_pages(spark, root), _worklist(spark, root),
                          _t(spark, root, "tracker_projects"))


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Pages that captured tracker replies still lack, with the last answer to each call."""
    return fe.failed_fetches(_t(spark, root, "tracker_responses"), _worklist(spark, root))


def compare_landed_vs_stored(spark: SparkSession, root: str) -> DataFrame:
    """How each loaded project's latest fetch differs from the stored snapshot."""
    return fe.compare_landed_vs_stored(_pages(spark, root), _worklist(spark, root),
                                       _t(spark, root, "issue_rows"))


def unloaded_projects(spark: SparkSession, root: str) -> DataFrame:
    """Worklist projects with neither stored issues nor a landed fetch."""
    return fe.unloaded_projects(_worklist(spark, root), _t(spark, root, "issue_rows"),
                                _pages(spark, root))


# ---------------------------------------------------------------- loading

def _store(spark: SparkSession, purpose: str) -> TrackerStore:
    return TrackerStore(spark, new_run_dir(spark, purpose))


def load_issue_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace each loaded project's stored issues with its latest fetch.

    The new table holds the rows of projects that were not loaded and the
    fresh rows; it is written and returned.
    """
    store = _store(spark, "issue-snapshot")
    copies, loaded = land_once(spark, *_registry_pages(spark, root, PAGES_WITHOUT_CHANGES),
                               f"{store.root}/landing")
    store.replace_projects("issues", ld.valid_issue_rows(ld.landed_issue_rows(copies)), loaded,
                           seed=_t(spark, root, "issue_rows"))
    return store.read("issues")


def load_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Replace each loaded project's stored change rows with its latest fetch."""
    store = _store(spark, "change-log")
    copies, loaded = land_once(spark, *_registry_pages(spark, root), f"{store.root}/landing")
    store.replace_projects("changes", ld.valid_change_rows(ld.landed_change_rows(copies)),
                           loaded, seed=_t(spark, root, "change_rows"))
    return store.read("changes")


def quarantine_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of current fetches that break the stored tables' rules,
    written to the reject table and returned."""
    store = _store(spark, "quarantine")
    copies, _ = land_once(spark, *_registry_pages(spark, root), f"{store.root}/landing")
    store.overwrite("rejects", ld.quarantine(ld.landed_issue_rows(copies),
                                             ld.landed_change_rows(copies)))
    return store.read("rejects")


def refresh_all(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole run over a store adopted from the stored snapshot and log."""
    store = _store(spark, "refresh")
    servers, projects, pages = _registry_pages(spark, root)
    return refresh(spark, servers, projects, pages, store, as_of, f"{store.root}/landing",
                   seed_issues=_t(spark, root, "issue_rows"),
                   seed_changes=_t(spark, root, "change_rows"))


def refresh_from_trackers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole run from captured tracker replies; returns each project's outcome."""
    store = _store(spark, "tracker-refresh")
    servers, projects, replies, issues, changes = (_t(spark, root, n) for n in (
        "tracker_servers", "tracker_projects", "tracker_responses", "issue_rows", "change_rows"))
    return refresh_from_replies(spark, servers, projects, replies, store, as_of,
                                f"{store.root}/landing", issues, changes)


def rebuild_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored tables made anew from landed pages alone; returns the metrics."""
    store = _store(spark, "rebuild")
    return rebuild(spark, *_registry_pages(spark, root), store, as_of, f"{store.root}/landing")


def repair_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log with every change once, under its issue's project name."""
    store = _store(spark, "change-repair")
    store.create(changes=_t(spark, root, "change_rows"), tables=("changes",))
    return repair.repair_change_log(store, _t(spark, root, "issue_rows"))


def compute_metric_store_written(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
                                 ) -> DataFrame:
    """All five metrics, overwriting a metric store with this run only."""
    store = _store(spark, "metrics")
    store.overwrite("metrics", compute_metric_store(spark, root, as_of))
    return store.read("metrics")


# ---------------------------------------------------------------- exports

def _current_copies(spark, root, purpose, schema):
    work = new_run_dir(spark, purpose)
    copies, _ = land_once(spark, *_registry_pages(spark, root, schema), f"{work}/landing")
    return copies, work


def export_issue_lines(spark: SparkSession, root: str) -> DataFrame:
    """One export line per current landed issue, also written as text files."""
    copies, work = _current_copies(spark, root, "issue-lines", PAGES_WITHOUT_CHANGES)
    lines = ex.issue_export_lines(copies)
    lines.select("line").write.text(f"{work}/lines")
    return lines


def export_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit line per changed field of current landed issues, also
    written as text files."""
    copies, work = _current_copies(spark, root, "change-audit", PAGES)
    lines = ex.change_audit_lines(copies)
    lines.select("line").write.text(f"{work}/lines")
    return lines


# -------------------------------------------------------------- data quality

def _rejects(spark, df, purpose):
    path = f"{new_run_dir(spark, purpose)}/rejects"
    df.write.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def validate_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored issue rows breaking the table's rules, written with reasons."""
    return _rejects(spark, q.validate_issue_rows(_t(spark, root, "issue_rows")),
                    "issue-rejects")


def validate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored change rows breaking the table's rules, written with reasons."""
    return _rejects(spark, q.validate_change_rows(_t(spark, root, "change_rows")),
                    "change-rejects")


def validate_metric_store(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows breaking the metric table's rules, with reasons."""
    return q.validate_metric_store(_t(spark, root, "metric_store"))


def distinct_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored change log without repeated rows."""
    return q.distinct_change_rows(_t(spark, root, "change_rows"))


def orphan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change-log issues missing from the stored snapshot."""
    return q.orphan_changes(_t(spark, root, "change_rows"), _t(spark, root, "issue_rows"))


def reused_issue_keys(spark: SparkSession, root: str) -> DataFrame:
    """Issue keys stored on more than one server."""
    return q.reused_issue_keys(_t(spark, root, "issue_rows"))


def project_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Projects whose change rows carry another name than their issues."""
    return q.project_name_mismatches(_t(spark, root, "issue_rows"),
                                     _t(spark, root, "change_rows"))


# ------------------------------------------------------------------- reports

def _ms(spark, root):
    return _t(spark, root, "metric_store")


def report_stale(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_stale(_ms(spark, root))


def report_rework(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_rework(_ms(spark, root))


def report_long_running(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_long_running(_ms(spark, root))


def report_long_running_formatted(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_long_running(_ms(spark, root), format_dates=True)


def report_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_lead_time(_ms(spark, root))


def report_wip(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_wip(_ms(spark, root))


def build_summary_report(spark: SparkSession, root: str, report_time=DEFAULT_AS_OF
                         ) -> DataFrame:
    """The five sections as one dataset, also written as JSON files."""
    report = rp.summary_report(_ms(spark, root), report_time)
    report.write.json(f"{new_run_dir(spark, 'summary-report')}/report")
    return report


def customer_report_groups(spark: SparkSession, root: str) -> DataFrame:
    return rp.customer_report_groups(_ms(spark, root))


def current_metric_run(spark: SparkSession, root: str) -> DataFrame:
    return rp.current_metric_run(_ms(spark, root))


def metric_counts_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return rp.metric_counts_per_customer(_ms(spark, root))


# ----------------------------------------------------------------- streaming

def _stream_table(spark: SparkSession, root: str, table: str, seed: str) -> DataFrame:
    from flowmetrics.streaming.pages import PageStreamLoader, run_to_end

    work = new_run_dir(spark, f"stream-{table}")
    store = TrackerStore(spark, f"{work}/store")
    store.create(**{table: _t(spark, root, seed)}, tables=(table,))
    loader = PageStreamLoader(spark, _worklist(spark, root), store, work, tables=(table,))
    pages = f"{root.rstrip('/')}/issue_pages.parquet"
    if any(f.endswith("/issue_pages.parquet") for f in spark.read.parquet(pages).inputFiles()):
        # A single landed file: stream its folder, admitting only that file.
        run_to_end(loader, os.path.dirname(pages), file_name_glob=os.path.basename(pages),
                   last_pages=True)
    else:
        run_to_end(loader, pages, last_pages=True)
    return store.read(table)


def stream_issue_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The issue table after streaming every landed page into it."""
    return _stream_table(spark, root, "issues", "issue_rows")


def stream_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change table after streaming every landed page into it."""
    return _stream_table(spark, root, "changes", "change_rows")
