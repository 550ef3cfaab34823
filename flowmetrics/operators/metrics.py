"""The five hygiene metrics, their long key/value form and the lead-time
summaries built on them.

Every metric joins distinct issue rows to the server registry (whatever the
server's status), so the reporting unit is the customer: servers whose
customer names are equal ignoring case and trailing spaces are pooled, and
NULL customers form one group.  Ages are calendar days between dates
(midnights crossed) up to the run's ``as_of``; thresholds are inclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.text import or_none, text_in, text_is, text_key
from flowmetrics.functions.time import AsOf, age_days, metric_time_text
from flowmetrics.operators.changes import ISSUE_ID, completion, issue_milestones, reopening, sprint_entry, transition
from flowmetrics.operators.joins import may_match, smallest_spelling, with_customer
from flowmetrics.session import new_run_dir

ISSUE_COLUMNS = ["server_id", "project", "issue_key", "status", "assignee",
                 "summary", "created_at", "updated_at"]

WIPMAX = "Hygiene:WIPMAX"
REWORK = "Hygiene:ISSUESREQUIRINGREWORK"
LONG_RUNNING = "Hygiene:ISSUESTAKINGNDAYS"
STALE = "Hygiene:ISSUESNOTUPDATEDNDAYS"
LEAD_TIME = "Hygiene:LEADTIMEAVG"
METRIC_NAMES = [WIPMAX, REWORK, LONG_RUNNING, STALE, LEAD_TIME]


def _issues_where(issues: DataFrame, cond: Column) -> DataFrame:
    """Distinct issue rows meeting ``cond``; the filter runs before the
    de-duplication shuffle and its date part reaches the Parquet scan."""
    return issues.select(*ISSUE_COLUMNS).where(cond).distinct()


def top_per_group(df: DataFrame, group: str, order: list[Column], top: int,
                  rank_col: str = "rn") -> DataFrame:
    """First ``top`` rows of each group by ``order``.

    ``row_number() <= top`` with a literal ``top`` is planned as a partial
    window group limit before the shuffle, so even a customer holding a
    third of all rows sends only ``top`` rows per map partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= top)


def _issue_tiebreak() -> list[Column]:
    # Total order after the documented keys, so that repeated runs agree.
    return [F.col(c).asc() for c in ("project", "status", "assignee", "summary",
                                     "created_at", "updated_at")]


# ---------------------------------------------------------------- stale issues

def all_stale_issues(issues: DataFrame, servers: DataFrame, as_of, min_days: int = 14,
                     ) -> DataFrame:
    """Every To Do or In Progress issue not updated for ``min_days`` or more."""
    return with_customer(_issues_where(issues, _stale(AsOf.of(as_of), min_days)), servers)


def _stale(as_of: AsOf, min_days: int) -> Column:
    return text_in("status", ["To Do", "In Progress"]) & as_of.at_least_days_old("updated_at", min_days)


def stale_issues(issues: DataFrame, servers: DataFrame, as_of, top: int = 3,
                 min_days: int = 14, all_rows: bool = False) -> DataFrame:
    """Per customer, the ``top`` least recently updated open issues untouched
    for ``min_days`` or more.  ``In Review`` is not an open status here."""
    as_of = AsOf.of(as_of)
    return _oldest(all_stale_issues(issues, servers, as_of, min_days), "updated_at", as_of,
                   None if all_rows else top)


def _oldest(df: DataFrame, time: str, as_of: AsOf, top: int | None) -> DataFrame:
    """Each customer's ``top`` issues (all, if None) by ``time``, earliest first, with their age."""
    if top is not None:
        df = top_per_group(df, "customer_key",
                           [F.col(time), F.col("server_id"), F.col("issue_key"), *_issue_tiebreak()], top)
    return df.select("customer", or_none("assignee").alias("assignee"), "server_id", "issue_key",
                     time, age_days(as_of, time).alias("age_days"))


# -------------------------------------------------------- long-running issues

def long_running_issues(issues: DataFrame, servers: DataFrame, as_of, top: int = 3,
                        min_days: int = 5, all_rows: bool = False) -> DataFrame:
    """Per customer, the ``top`` earliest-created In Progress issues created
    ``min_days`` or more days ago (age is measured from creation)."""
    as_of = AsOf.of(as_of)
    df = with_customer(_issues_where(issues, _long_running(as_of, min_days)), servers)
    return _oldest(df, "created_at", as_of, None if all_rows else top)


def _long_running(as_of: AsOf, min_days: int) -> Column:
    return _in_progress() & as_of.at_least_days_old("created_at", min_days)


# ------------------------------------------------------------ work in progress

def wip_counts(issues: DataFrame, servers: DataFrame) -> DataFrame:
    """In Progress issues per (customer group, assignee group).

    A NULL assignee counts as ``'None'``.  Each group is shown by its
    smallest spelling.  The count is partially aggregated map-side, so a
    hot customer costs one row per map task in the shuffle.
    """
    return _count_per_assignee(with_customer(_issues_where(issues, _in_progress()), servers))


def _in_progress() -> Column:
    return text_is("status", "In Progress")


def _count_per_assignee(df: DataFrame) -> DataFrame:
    df = df.withColumn("assignee_name", or_none("assignee"))
    return (
        df.groupBy("customer_key", text_key("assignee_name").alias("assignee_key"))
        .agg(
            F.min("customer").alias("customer"),
            F.min("assignee_name").alias("assignee"),
            F.count(F.lit(1)).alias("wip_count"),
        )
        .withColumn("customer", smallest_spelling())
    )


def wip_leaders(issues: DataFrame, servers: DataFrame, top: int = 1) -> DataFrame:
    """Per customer, the ``top`` assignees holding the most In Progress issues.

    Exactly ``top`` rows per customer even when counts tie; ties go to the
    smallest assignee spelling.
    """
    return _largest_counts(wip_counts(issues, servers), top)


def _largest_counts(counts: DataFrame, top: int) -> DataFrame:
    ranked = top_per_group(counts, "customer_key",
                           [F.col("wip_count").desc(), F.col("assignee").asc()], top)
    return ranked.select("customer", "assignee", "wip_count")


# -------------------------------------------------------------------- rework

def rework_issues(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
                  days_back: int = 14, strict: bool = False) -> DataFrame:
    """Issues reopened (Done -> In Progress) within ``days_back`` days.

    By default a change matches on issue key alone, of any field and on any
    server, as the original metric did.  ``strict=True`` requires a STATUS
    change on the issue's own server.  One row per issue row however often
    it was reopened; ``updated_at`` is the issue's last update.
    """
    as_of = AsOf.of(as_of)
    recent = as_of.within_days("changed_at", days_back)
    if strict:
        keys = ["server_id", "issue_key"]
        reopened = changes.where(reopening("STATUS") & recent)
    else:
        keys = ["issue_key"]
        reopened = changes.where(transition("Done", "In Progress") & recent)
    reopened = reopened.select(*keys).distinct()
    # Semi-join first: the join's hash partitioning on the key also serves
    # the de-duplication, so the issue table is shuffled once.
    df = issues.select(*ISSUE_COLUMNS).join(reopened, keys, "left_semi").distinct()
    return _last_updates(with_customer(df, servers))


def _last_updates(df: DataFrame) -> DataFrame:
    return df.select("customer", or_none("assignee").alias("assignee"), "server_id", "issue_key", "updated_at")


# ----------------------------------------------------------------- lead time

def lead_times(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
               days_back: int = 30, none_is_empty: bool = False) -> DataFrame:
    """For each Done issue updated within ``days_back`` days: calendar days
    from its latest sprint entry to its latest completion.

    The two milestones are found independently over the whole change log,
    so the result may be negative, or NULL when one is missing.  Changes of
    other issues are dropped before they are grouped.
    """
    done = _issues_where(issues, _recently_done(AsOf.of(as_of), days_back))
    milestones = issue_milestones(may_match(changes, done, ISSUE_ID), none_is_empty)
    return _lead_days(with_customer(done, servers).join(milestones, ISSUE_ID, "left"))


def _recently_done(as_of: AsOf, days_back: int) -> Column:
    return text_is("status", "Done") & as_of.within_days("updated_at", days_back)


def _lead_days(df: DataFrame) -> DataFrame:
    return df.select(
        "customer", or_none("assignee").alias("assignee"), "server_id", "issue_key",
        "sprint_entered_at", "done_at",
        F.datediff(F.col("done_at"), F.col("sprint_entered_at")).alias("lead_days"))


def _known_lead_times(issues, changes, servers, as_of, days_back):
    lt = lead_times(issues, changes, servers, as_of, days_back)
    return lt.where(F.col("lead_days").isNotNull()).withColumn(
        "customer_key", text_key("customer"))


def avg_lead_time_per_customer(issues: DataFrame, changes: DataFrame, servers: DataFrame,
                               as_of, days_back: int = 30) -> DataFrame:
    """Mean lead time per customer group, negative values included."""
    return (
        _known_lead_times(issues, changes, servers, as_of, days_back)
        .groupBy("customer_key")
        .agg(F.min("customer").alias("customer"),
             F.count(F.lit(1)).alias("lead_issues"),
             F.avg("lead_days").alias("avg_lead_days"))
        .select("customer", "lead_issues", "avg_lead_days")
    )


def top_lead_times(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
                   days_back: int = 30, top: int = 3) -> DataFrame:
    """Per customer group, the ``top`` issues with the longest lead times."""
    lt = _known_lead_times(issues, changes, servers, as_of, days_back)
    ranked = top_per_group(lt, "customer_key",
                           [F.col("lead_days").desc(), F.col("server_id").asc(),
                            F.col("issue_key").asc(), F.col("assignee").asc()],
                           top, rank_col="rank")
    return ranked.select("customer", "assignee", "server_id", "issue_key", "lead_days",
                         F.col("rank").cast("int").alias("rank"))


def lead_time_quantiles(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
                        days_back: int = 30, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lead time per customer group.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated and no group's values are ever collected; the rank
    error is at most ``n / accuracy``.
    """
    return (
        _known_lead_times(issues, changes, servers, as_of, days_back)
        .groupBy("customer_key")
        .agg(F.min("customer").alias("customer"),
             F.count(F.lit(1)).alias("lead_issues"),
             F.percentile_approx("lead_days", 0.5, accuracy).alias("p50"),
             F.percentile_approx("lead_days", 0.9, accuracy).alias("p90"))
        .select("customer", "lead_issues", F.col("p50").cast("int"), F.col("p90").cast("int"))
    )


def lead_time_by_week(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
                      days_back: int = 30) -> DataFrame:
    """Per customer group and week of completion (weeks start on Monday):
    completed issues with a known lead time and their mean lead days, to
    show whether lead time is improving."""
    return (
        _known_lead_times(issues, changes, servers, as_of, days_back)
        .withColumn("done_day", F.to_date("done_at"))
        # Monday of the completion week; date arithmetic keeps the session
        # time zone out of it.
        .withColumn("week_start", F.date_sub(
            F.col("done_day"), (F.dayofweek("done_day") + F.lit(5)) % F.lit(7)))
        .groupBy("customer_key", "week_start")
        .agg(F.min("customer").alias("customer"),
             F.count(F.lit(1)).alias("lead_issues"),
             F.avg("lead_days").alias("avg_lead_days"))
        .withColumn("customer", smallest_spelling())
        .select("customer", "week_start", "lead_issues", "avg_lead_days")
    )


# ------------------------------------------------------------- metric store

def to_metric_rows(df: DataFrame, metric: str, key2: Column | None, value1: Column,
                   value2: Column | None, as_of) -> DataFrame:
    """A typed metric result in the store's long key/value form.

    ``key1`` is the assignee, values are text, and a row whose ``value1``
    would be NULL is left out (the store requires it).
    """
    as_of = AsOf.of(as_of)
    null = F.lit(None).cast("string")
    return df.select(
        F.col("customer"),
        F.lit(metric).alias("metric"),
        null.alias("submetric"),
        F.col("assignee").alias("key1"),
        (key2.cast("string") if key2 is not None else null).alias("key2"),
        value1.cast("string").alias("value1"),
        (value2.cast("string") if value2 is not None else null).alias("value2"),
        as_of.timestamp().alias("computed_at"),
    ).where(F.col("value1").isNotNull())


def _milestones_by_key(changes: DataFrame, as_of: AsOf, days_back: int) -> DataFrame:
    """Per issue key: whether an issue of that key was reopened within ``days_back``
    days on any server, and the milestones on each server."""
    entry, done = sprint_entry(), completion()
    reopened = transition("Done", "In Progress") & as_of.within_days("changed_at", days_back)
    per_issue = (changes.where(entry | done | reopened).groupBy(*ISSUE_ID)
                 .agg(F.max(F.when(entry, F.col("changed_at"))).alias("sprint_entered_at"),
                      F.max(F.when(done, F.col("changed_at"))).alias("done_at"),
                      F.coalesce(F.bool_or(reopened), F.lit(False)).alias("reopened")))
    # At most one entry per tracker server.
    return per_issue.groupBy("issue_key").agg(
        F.bool_or("reopened").alias("reopened"),
        F.collect_list(F.struct("server_id", "sprint_entered_at", "done_at")).alias("on_servers"))


def served_issues(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of) -> DataFrame:
    """Every distinct issue row that some metric needs, with its customer, its
    milestones and a flag per metric, from one scan of issues and of changes.

    The thresholds are the defaults of the single metrics.
    """
    as_of = AsOf.of(as_of)
    flags = {
        WIPMAX: _in_progress(),
        REWORK: F.coalesce("reopened", F.lit(False)),
        LONG_RUNNING: _long_running(as_of, 5),
        STALE: _stale(as_of, 14),
        LEAD_TIME: _recently_done(as_of, 30),
    }
    own = F.get(F.filter("on_servers", lambda s: s["server_id"] == F.col("server_id")), F.lit(0))
    df = (issues.select(*ISSUE_COLUMNS).join(_milestones_by_key(changes, as_of, 14), "issue_key", "left")
          .select(*ISSUE_COLUMNS, own["sprint_entered_at"].alias("sprint_entered_at"), own["done_at"].alias("done_at"),
                  F.array_compact(F.array(*(F.when(cond, F.lit(name)) for name, cond in flags.items()))).alias("metrics"))
          .where(F.size("metrics") > 0).distinct())
    return with_customer(df, servers)


def all_metrics(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of
                ) -> DataFrame:
    """All five metrics with default parameters, as one long table.

    The issues that serve any metric are written to the shared working folder
    first, so issues and changes are read once for all five.
    """
    as_of, spark = AsOf.of(as_of), issues.sparkSession
    served = served_issues(issues, changes, servers, as_of)
    path = f"{new_run_dir(spark, 'metric-issues')}/served"
    served.write.parquet(path)
    stored = spark.read.schema(served.schema).parquet(path)

    def of(metric: str) -> DataFrame:
        return stored.where(F.array_contains("metrics", metric))

    parts = [
        to_metric_rows(_largest_counts(_count_per_assignee(of(WIPMAX)), 1), WIPMAX, None,
                       F.col("wip_count"), None, as_of),
        to_metric_rows(_last_updates(of(REWORK)), REWORK,
                       F.col("issue_key"), metric_time_text("updated_at"), None, as_of),
        to_metric_rows(_oldest(of(LONG_RUNNING), "created_at", as_of, 3), LONG_RUNNING,
                       F.col("issue_key"), metric_time_text("created_at"),
                       F.col("age_days"), as_of),
        to_metric_rows(_oldest(of(STALE), "updated_at", as_of, 3), STALE,
                       F.col("issue_key"), metric_time_text("updated_at"),
                       F.col("age_days"), as_of),
        to_metric_rows(_lead_days(of(LEAD_TIME)), LEAD_TIME,
                       F.col("issue_key"), F.col("lead_days"), None, as_of),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------- check SQL (DuckDB)
# Written independently of the DataFrame code: correlated subqueries where
# the DataFrame code joins.  Parameters are the defaults with
# as_of = 2024-07-01 12:00:00.

_ISSUES_WITH_CUSTOMER = """
  SELECT s.customer, lower(rtrim(s.customer)) AS ck, i.*
  FROM (SELECT DISTINCT server_id, project, issue_key, status, assignee, summary,
               created_at, updated_at FROM issue_rows) i
  JOIN tracker_servers s ON s.server_id = i.server_id
"""

STALE_ISSUES_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER}), k AS (
  SELECT *, date_diff('day', CAST(updated_at AS DATE), DATE '2024-07-01') AS age
  FROM j WHERE lower(rtrim(status)) IN ('to do', 'in progress'))
SELECT customer, coalesce(assignee, 'None') AS assignee, server_id, issue_key, updated_at,
       CAST(age AS INTEGER) AS age_days
FROM (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY updated_at, server_id, issue_key,
             project, status, assignee NULLS FIRST, summary NULLS FIRST, created_at) AS rn
      FROM k WHERE age >= 14)
WHERE rn <= 3
"""

ALL_STALE_ISSUES_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER})
SELECT customer, coalesce(assignee, 'None') AS assignee, server_id, issue_key, updated_at,
       CAST(date_diff('day', CAST(updated_at AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days
FROM j WHERE lower(rtrim(status)) IN ('to do', 'in progress')
  AND date_diff('day', CAST(updated_at AS DATE), DATE '2024-07-01') >= 14
"""

LONG_RUNNING_ISSUES_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER}), k AS (
  SELECT *, date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS age
  FROM j WHERE lower(rtrim(status)) = 'in progress')
SELECT customer, coalesce(assignee, 'None') AS assignee, server_id, issue_key, created_at,
       CAST(age AS INTEGER) AS age_days
FROM (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY created_at, server_id, issue_key,
             project, status, assignee NULLS FIRST, summary NULLS FIRST,
             updated_at NULLS FIRST) AS rn
      FROM k WHERE age >= 5)
WHERE rn <= 3
"""

ALL_LONG_RUNNING_ISSUES_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER})
SELECT customer, coalesce(assignee, 'None') AS assignee, server_id, issue_key, created_at,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days
FROM j WHERE lower(rtrim(status)) = 'in progress'
  AND date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') >= 5
"""

WIP_COUNTS_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER})
SELECT min(min(customer)) OVER (PARTITION BY ck) AS customer,
       min(coalesce(assignee, 'None')) AS assignee, count(*) AS wip_count
FROM j WHERE lower(rtrim(status)) = 'in progress'
GROUP BY ck, lower(rtrim(coalesce(assignee, 'None')))
"""

WIP_LEADERS_SQL = f"""
WITH j AS ({_ISSUES_WITH_CUSTOMER}), c AS (
  SELECT ck, min(min(customer)) OVER (PARTITION BY ck) AS customer, min(coalesce(assignee, 'None')) AS assignee,
         count(*) AS wip_count
  FROM j WHERE lower(rtrim(status)) = 'in progress'
  GROUP BY ck, lower(rtrim(coalesce(assignee, 'None'))))
SELECT customer, assignee, wip_count
FROM (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY wip_count DESC, assignee) AS rn
      FROM c)
WHERE rn = 1
"""
