"""Report views over the metric store.

Each section filters the store to one metric (name compared ignoring case
and trailing spaces), relabels the key/value columns and orders rows by
customer, NULL first.  All runs and repeated rows in the store are shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.text import text_in, text_is, text_key
from flowmetrics.functions.time import AsOf, display_datetime
from flowmetrics.operators.joins import smallest_spelling
from flowmetrics.operators.metrics import LEAD_TIME, LONG_RUNNING, REWORK, STALE, WIPMAX

# Report sections in display order: (number, metric, caption).
SECTIONS = [
    (1, STALE, "Open issues not updated for 14 or more days"),
    (2, REWORK, "Issues moved from Done back to In Progress in the last 14 days"),
    (3, LONG_RUNNING, "In Progress issues created 5 or more days ago, earliest first"),
    (4, LEAD_TIME, "Days from latest sprint entry to completion"),
    (5, WIPMAX, "Assignee holding the most In Progress issues"),
]


def metric_rows(metrics: DataFrame, metric: str) -> DataFrame:
    return metrics.where(text_is("metric", metric))


def _by_customer(df: DataFrame, *first: str) -> DataFrame:
    """Sorted by customer, then by the rest, so that a large customer's rows spread over tasks."""
    rest = [c for c in ("assignee", "issue", "computed_at") if c in df.columns]
    return df.orderBy(*first, *(F.col(c).asc_nulls_first() for c in ("customer", *rest)))


def report_stale(metrics: DataFrame) -> DataFrame:
    return _by_customer(metric_rows(metrics, STALE).select(
        "customer", F.col("key1").alias("assignee"), F.col("key2").alias("issue"),
        F.col("value1").alias("last_update"), F.col("value2").alias("days_old"),
        "computed_at"))


def report_rework(metrics: DataFrame) -> DataFrame:
    return _by_customer(metric_rows(metrics, REWORK).select(
        "customer", F.col("key1").alias("assignee"), F.col("key2").alias("issue"),
        F.col("value1").alias("last_update"), "computed_at"))


def report_long_running(metrics: DataFrame, format_dates: bool = False) -> DataFrame:
    created = display_datetime("value1") if format_dates else F.col("value1")
    return _by_customer(metric_rows(metrics, LONG_RUNNING).select(
        "customer", F.col("key1").alias("assignee"), F.col("key2").alias("issue"),
        created.alias("created"), F.col("value2").alias("days_old"), "computed_at"))


def report_lead_time(metrics: DataFrame) -> DataFrame:
    return _by_customer(metric_rows(metrics, LEAD_TIME).select(
        "customer", F.col("key1").alias("assignee"), F.col("key2").alias("issue"),
        F.col("value1").alias("lead_days"), "computed_at"))


def report_wip(metrics: DataFrame) -> DataFrame:
    return _by_customer(metric_rows(metrics, WIPMAX).select(
        "customer", F.col("key1").alias("assignee"), F.col("value1").alias("wip_count"),
        "computed_at"))


def _section_of(metric: Column) -> tuple[Column, Column]:
    key = text_key(metric)
    number = caption = None
    for n, name, text in SECTIONS:
        cond = key == F.lit(name.lower())
        number = F.when(cond, F.lit(n)) if number is None else number.when(cond, F.lit(n))
        caption = (F.when(cond, F.lit(text)) if caption is None
                   else caption.when(cond, F.lit(text)))
    return number, caption


def summary_report(metrics: DataFrame, report_time) -> DataFrame:
    """All five sections as one dataset with section number, caption and
    the report time, ordered by section then customer."""
    number, caption = _section_of(F.col("metric"))
    return _by_customer(
        metrics.select(number.cast("int").alias("section"), caption.alias("caption"),
                       "customer", F.col("key1").alias("assignee"),
                       F.col("key2").alias("issue"), "value1", "value2", "computed_at",
                       AsOf.of(report_time).timestamp().alias("report_time"))
        .where(F.col("section").isNotNull()), "section")


def customer_report_groups(metrics: DataFrame) -> DataFrame:
    """Each section's detail rows nested under their customer (exact value).

    One array per (section, customer), sorted, repeats kept; the flat
    section views are the scalable form when a customer has very many rows.
    """
    number, _ = _section_of(F.col("metric"))
    detail = F.struct(F.col("key1").alias("assignee"), F.col("key2").alias("issue"),
                      "value1", "value2", "computed_at")
    return (
        metrics.select(number.cast("int").alias("section"), "customer", detail.alias("d"))
        .where(F.col("section").isNotNull())
        .groupBy("section", "customer")
        .agg(F.count(F.lit(1)).alias("detail_count"),
             F.sort_array(F.collect_list("d")).alias("details"))
    )


def current_metric_run(metrics: DataFrame) -> DataFrame:
    """Rows of the latest run (greatest computed_at), all columns unchanged."""
    latest = metrics.agg(F.max("computed_at").alias("computed_at"))
    # A global aggregate has exactly one row, so broadcasting it is safe.
    return (metrics.join(F.broadcast(latest), "computed_at", "left_semi")
            .select(*metrics.columns))


def metric_counts_per_customer(metrics: DataFrame) -> DataFrame:
    """Rows per (customer group, canonical metric) in the latest run."""
    names = [name for _, name, _ in SECTIONS]
    canonical = None
    for name in names:
        cond = text_is("metric", name)
        canonical = (F.when(cond, F.lit(name)) if canonical is None
                     else canonical.when(cond, F.lit(name)))
    return (
        current_metric_run(metrics).where(text_in("metric", names))
        .groupBy(text_key("customer").alias("customer_key"), canonical.alias("metric"))
        .agg(F.min("customer").alias("customer"), F.count(F.lit(1)).alias("metric_rows"))
        .withColumn("customer", smallest_spelling())
        .select("customer", "metric", "metric_rows")
    )


def _section_sql(metric: str, cols: str) -> str:
    return (f"SELECT {cols} FROM metric_store WHERE lower(rtrim(metric)) = '{metric.lower()}'")


REPORT_STALE_SQL = _section_sql(
    STALE, "customer, key1 AS assignee, key2 AS issue, value1 AS last_update, "
    "value2 AS days_old, computed_at")
REPORT_REWORK_SQL = _section_sql(
    REWORK, "customer, key1 AS assignee, key2 AS issue, value1 AS last_update, computed_at")
REPORT_LONG_RUNNING_SQL = _section_sql(
    LONG_RUNNING, "customer, key1 AS assignee, key2 AS issue, value1 AS created, "
    "value2 AS days_old, computed_at")
REPORT_LONG_RUNNING_FORMATTED_SQL = _section_sql(
    LONG_RUNNING, "customer, key1 AS assignee, key2 AS issue, "
    "strftime(TRY_STRPTIME(substr(value1, 1, 19), '%Y-%m-%d %H:%M:%S'), '%-m/%-d/%Y %-I:%M %p')"
    " AS created, value2 AS days_old, computed_at")
REPORT_LEAD_TIME_SQL = _section_sql(
    LEAD_TIME, "customer, key1 AS assignee, key2 AS issue, value1 AS lead_days, computed_at")
REPORT_WIP_SQL = _section_sql(
    WIPMAX, "customer, key1 AS assignee, value1 AS wip_count, computed_at")

_SECTION_CASE = "CASE lower(rtrim(metric)) " + " ".join(
    f"WHEN '{name.lower()}' THEN {n}" for n, name, _ in SECTIONS) + " END"

CUSTOMER_REPORT_GROUPS_SQL = f"""
SELECT section, customer, count(*) AS detail_count,
       list({{'assignee': key1, 'issue': key2, 'value1': value1, 'value2': value2,
             'computed_at': computed_at}}
            ORDER BY key1 NULLS FIRST, key2 NULLS FIRST, value1 NULLS FIRST,
                     value2 NULLS FIRST, computed_at NULLS FIRST) AS details
FROM (SELECT CAST({_SECTION_CASE} AS INTEGER) AS section, * FROM metric_store)
WHERE section IS NOT NULL
GROUP BY section, customer
"""

CURRENT_METRIC_RUN_SQL = """
SELECT * FROM metric_store WHERE computed_at = (SELECT max(computed_at) FROM metric_store)
"""

METRIC_COUNTS_PER_CUSTOMER_SQL = f"""
SELECT min(min(customer)) OVER (PARTITION BY ck) AS customer, metric, count(*) AS metric_rows
FROM (SELECT customer, lower(rtrim(customer)) AS ck,
             CASE lower(rtrim(metric)) {' '.join(f"WHEN '{n.lower()}' THEN '{n}'" for _, n, _ in SECTIONS)} END AS metric
      FROM metric_store WHERE computed_at = (SELECT max(computed_at) FROM metric_store))
WHERE metric IS NOT NULL
GROUP BY ck, metric
"""

SUMMARY_REPORT_SQL = f"""
SELECT CAST({_SECTION_CASE} AS INTEGER) AS section,
       CASE lower(rtrim(metric)) {' '.join(f"WHEN '{name.lower()}' THEN '{text}'" for _, name, text in SECTIONS)} END AS caption,
       customer, key1 AS assignee, key2 AS issue, value1, value2, computed_at,
       TIMESTAMP '2024-07-01 12:00:00' AS report_time
FROM metric_store WHERE {_SECTION_CASE} IS NOT NULL
"""
