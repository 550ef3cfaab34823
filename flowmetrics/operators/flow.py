"""How work flows over time: status counts per day, time in each status, the
history of the hygiene figures, sprint outcomes and reopenings.

Text tests ignore case and trailing spaces; issue keys compare exactly.  An
issue is a ``(server_id, issue_key)``, however often it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.text import text_is, text_key
from flowmetrics.functions.time import AsOf, seconds_between
from flowmetrics.operators.changes import ISSUE_ID, completion, reopening
from flowmetrics.operators.joins import customer_map


def _status(c: str) -> Column:
    return F.upper(F.rtrim(F.col(c)))


def _customer_names(servers: DataFrame) -> DataFrame:
    """server_id -> the customer's group key and its smallest spelling in the registry."""
    names = customer_map(servers)
    return names.withColumn("customer", F.min("customer").over(Window.partitionBy("customer_key")))


def _stored_status(issues: DataFrame, servers: DataFrame) -> DataFrame:
    """Each issue once, with its earliest creation, its stored status and its customer."""
    return (issues.groupBy(*ISSUE_ID)
            .agg(F.min("created_at").alias("created_at"), F.min(_status("status")).alias("status"))
            .join(_customer_names(servers), "server_id"))


def _status_changes(changes: DataFrame) -> DataFrame:
    """Each STATUS change once, however often it is stored."""
    return (changes.where(text_is("field", "STATUS"))
            .select(*ISSUE_ID, "change_id", "changed_at", _status("from_text").alias("left_status"),
                    _status("to_text").alias("entered_status")).distinct())


def cumulative_flow(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of
                    ) -> DataFrame:
    """Issues of each customer in each status at the end of every day.

    The stored status is the last one, and the change log is undone backwards
    from it: a status holds its present issues, less those that changed into it
    after the day, plus those that changed out of it.  Each issue and change is
    turned into steps, +1 or -1 from some day on, and summed per customer,
    status and day before the running total, so the window sees one row per
    day however many issues a customer has.  A change dated before its issue
    was created counts from the day of creation.
    """
    as_of = AsOf.of(as_of)
    stock = _stored_status(issues, servers).withColumn("created", F.col("created_at").cast("date"))
    moves = _status_changes(changes).where(~F.col("left_status").eqNullSafe(F.col("entered_status")))
    # The stored status counts from creation on.  Each change moves one count
    # back to the old status, from creation until the day of the change.
    moved = stock.select(*ISSUE_ID, "customer", "created").join(moves, ISSUE_ID).withColumn(
        "changed", F.col("changed_at").cast("date")).where("changed > created")

    def step(day: str, status: str, count: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.col(status).alias("status"), F.lit(count).alias("step"))

    steps = stock.select("customer", F.col("created").alias("day"), "status", F.lit(1).alias("step")).unionByName(
        moved.select("customer", F.inline(F.array(
            step("created", "left_status", 1), step("changed", "left_status", -1),
            step("created", "entered_status", -1), step("changed", "entered_status", 1)))))
    daily = (steps.where(F.col("day") <= as_of.date())
             .groupBy("customer", "status", "day").agg(F.sum("step").alias("step")).where("step <> 0"))
    line = Window.partitionBy("customer", "status").orderBy("day")
    # A total holds from its day until the day before the next change of it.
    spans = daily.select(
        "customer", "status", "day", F.sum("step").over(line).alias("issues"),
        F.coalesce(F.date_sub(F.lead("day").over(line), 1), as_of.date()).alias("until"))
    return spans.where("issues <> 0").select(
        "customer", F.explode(F.sequence("day", "until")).alias("day"), "status", "issues")


def time_in_status(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of) -> DataFrame:
    """How long each customer's issues stood in each status, until ``as_of``.

    An issue's age counts for its stored status, and each change moves the time
    from creation to the change from the status it entered to the one it left.
    So the times of an issue always add up to its age, and only changes that
    contradict each other make one of them negative.  Changes dated before
    creation or after ``as_of`` count as made then.
    """
    now = AsOf.of(as_of).timestamp()
    stock = _stored_status(issues, servers).where(F.col("created_at") <= now)
    age = seconds_between("created_at", now)
    moved = (stock.select(*ISSUE_ID, "customer", "created_at").join(_status_changes(changes), ISSUE_ID)
             .withColumn("seconds", seconds_between(
                 "created_at", F.greatest("created_at", F.least(F.col("changed_at"), now)))))

    def part(status: str, seconds: Column) -> Column:
        return F.struct(F.col(status).alias("status"), seconds.alias("seconds"))

    parts = stock.select(*ISSUE_ID, "customer", "status", age.alias("seconds")).unionByName(
        moved.select(*ISSUE_ID, "customer", F.inline(F.array(
            part("left_status", F.col("seconds")), part("entered_status", -F.col("seconds"))))))
    return (parts.groupBy(*ISSUE_ID, "customer", "status").agg(F.sum("seconds").alias("seconds"))
            .groupBy("customer", "status")
            .agg(F.count(F.lit(1)).alias("issues"), (F.sum("seconds").cast("double") / 86_400).alias("total_days"))
            .withColumn("avg_days", F.col("total_days") / F.col("issues")))


def hygiene_history(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of, every_days: int = 7,
                    long_days: int = 5, stale_days: int = 14, reopened_days: int = 14) -> DataFrame:
    """Each customer's In Progress, long-running, stale and reopened issues at ``as_of`` and
    every ``every_days`` days before it, worked out from the change log.

    Between two of its changes nothing about an issue changes but its age, so
    each such span is turned into the run of reports it covers: a step up at the
    first, a step down after the last.  The steps are summed per customer and
    report before the running total, so an issue costs a few rows however many
    reports there are.  Reports are numbered backwards from ``as_of``.
    """
    as_of = AsOf.of(as_of)
    counts = ["issues", "wip_issues", "long_running_issues", "stale_issues", "reopened_issues"]

    def report(time: Column) -> Column:
        """Number of the first report at or after ``time``; negative if there is none."""
        return F.floor(seconds_between(time, as_of.timestamp()) / (every_days * 86_400)).cast("int")

    def days_later(time: str, days: int) -> Column:
        return F.date_add(time, days).cast("timestamp_ntz")

    def span(count: str, start: Column, end: Column, holds: Column) -> Column:
        """Steps for ``count`` from ``start`` until before ``end``, which may be NULL."""
        def step(time: Column, size: int) -> Column:
            return F.struct(F.lit(count).alias("count"), report(time).alias("report"), F.lit(size).alias("step"))
        return F.when(holds & F.coalesce(start < end, F.lit(True)), F.array(step(start, 1), step(end, -1))).otherwise(F.array())

    stock = _stored_status(issues, servers)
    status = text_is("field", "STATUS")
    moves = changes.select(
        *ISSUE_ID, "changed_at", F.when(status, F.col("change_id")).alias("change_id"),
        *(F.when(status, _status(c)).alias(c) for c in ("from_text", "to_text"))).distinct()

    def net_exits(name: str) -> Column:
        """Changes out of a status less those into it."""
        return F.count_if(F.col("from_text") == name) - F.count_if(F.col("to_text") == name)

    created = stock.select(*ISSUE_ID, F.col("created_at").alias("since"), F.lit(0).alias("to_do"), F.lit(0).alias("in_progress"))
    changed = (moves.groupBy(*ISSUE_ID, F.col("changed_at").alias("since"))
               .agg(net_exits("TO DO").alias("to_do"), net_exits("IN PROGRESS").alias("in_progress")))
    in_order = Window.partitionBy(*ISSUE_ID).orderBy("since")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    spans = (created.unionByName(changed).groupBy(*ISSUE_ID, "since").agg(F.sum("to_do").alias("to_do"), F.sum("in_progress").alias("in_progress"))
             .select(*ISSUE_ID, "since", F.lead("since").over(in_order).alias("until"),
                     *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("to_do", "in_progress")))
             .join(stock, ISSUE_ID).where("since >= created_at"))

    def stands(column: str, name: str) -> Column:
        return F.col(column) + F.coalesce((F.col("status") == name).cast("int"), F.lit(0)) > 0

    since, until, wip = F.col("since"), F.col("until"), stands("in_progress", "IN PROGRESS")
    steps = spans.select("customer", F.inline(F.concat(
        span("issues", since, F.lit(None).cast("timestamp_ntz"), since == F.col("created_at")),
        span("wip_issues", since, until, wip),
        span("long_running_issues", F.greatest(since, days_later("created_at", long_days)), until, wip),
        span("stale_issues", F.greatest(since, days_later("since", stale_days)), until, wip | stands("to_do", "TO DO")))))

    # A reopening counts until it is too old or followed by the next one, for every issue of its key.
    per_key = Window.partitionBy("issue_key").orderBy("changed_at")
    reopened = (changes.where(reopening(None)).select("issue_key", "changed_at").distinct()
                .withColumn("until", F.least(F.lead("changed_at").over(per_key), days_later("changed_at", reopened_days + 1)))
                .join(stock.select("issue_key", "customer", "created_at"), "issue_key"))
    steps = steps.unionByName(reopened.select("customer", F.inline(
        span("reopened_issues", F.greatest("changed_at", "created_at"), F.col("until"), F.lit(True)))))

    weekly = (steps.where("report >= 0").groupBy("customer", "report")
              .agg(*(F.sum(F.when(F.col("count") == c, F.col("step")).otherwise(0)).alias(c) for c in counts)))
    line = Window.partitionBy("customer").orderBy(F.col("report").desc())
    totals = weekly.select(
        "customer", "report", F.coalesce(F.lead("report").over(line) + 1, F.lit(0)).alias("last"),
        *(F.sum(c).over(line).alias(c) for c in counts)).where("issues > 0")
    return (totals.withColumn("report", F.explode(F.sequence("last", "report")))
            .select("customer", (as_of.timestamp() - F.make_dt_interval(F.col("report") * every_days)).alias("report_time"), *counts[1:]))


def reopen_rate_per_customer(issues: DataFrame, changes: DataFrame, servers: DataFrame, as_of,
                             days_back: int = 30) -> DataFrame:
    """Per customer, the share of issues completed within ``days_back`` days that were reopened later."""
    recent = completion() & AsOf.of(as_of).within_days("changed_at", days_back)
    done = (changes.where(completion() | reopening())
            .groupBy(*ISSUE_ID)
            .agg(F.min(F.when(recent, F.col("changed_at"))).alias("completed_at"),
                 F.max(F.when(reopening(), F.col("changed_at"))).alias("reopened_at"))
            .where("completed_at IS NOT NULL"))
    counted = (done.join(issues.select(*ISSUE_ID), ISSUE_ID, "left_semi")
               .join(_customer_names(servers), "server_id")
               .groupBy("customer")
               .agg(F.count(F.lit(1)).alias("completed_issues"),
                    F.count_if(F.col("reopened_at") > F.col("completed_at")).alias("reopened_issues")))
    return counted.withColumn("reopen_rate", F.col("reopened_issues") / F.col("completed_issues"))


def sprint_outcomes(changes: DataFrame) -> DataFrame:
    """Per project and sprint: issues that entered, were completed in it, or went on to another sprint.

    A completion counts for the sprint that the issue's latest SPRINT change
    at or before it names (for each, if several share that time).  An issue
    completed in a sprint isn't carried over from it.  Windows and joins are
    keyed by issue, so a large project spreads over all tasks.
    """
    named = text_is("field", "SPRINT")
    events = changes.where(named | completion()).select(
        *ISSUE_ID, "changed_at", named.alias("is_sprint"),
        F.when(named, F.col("to_text")).alias("sprint")).distinct()
    # The range takes in all changes of one moment.
    so_far = (Window.partitionBy(*ISSUE_ID).orderBy("changed_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    completed = (events.withColumn("sprint_since", F.max(F.when(F.col("is_sprint"), F.col("changed_at"))).over(so_far))
                 .where("NOT is_sprint AND sprint_since IS NOT NULL")
                 .select(*ISSUE_ID, F.col("sprint_since").alias("changed_at")).distinct()
                 .withColumn("completes", F.lit(True)))
    entries = (events.withColumn("sprint_key", text_key("sprint"))
               .where(~F.col("sprint_key").isin("", "none"))
               .join(completed, [*ISSUE_ID, "changed_at"], "left")
               .groupBy(*ISSUE_ID, "sprint_key")
               .agg(F.min("sprint").alias("sprint"), F.min("changed_at").alias("first_entry"),
                    F.max("changed_at").alias("last_entry"),
                    F.coalesce(F.max("completes"), F.lit(False)).alias("completed")))
    # Latest entry into any other sprint: the issue's last one, or for that
    # sprint itself the one before.
    in_order = Window.partitionBy(*ISSUE_ID).orderBy("last_entry", "sprint_key")
    entries = entries.withColumn("other_entry", F.when(
        F.lead("sprint_key").over(in_order).isNull(), F.lag("last_entry").over(in_order))
        .otherwise(F.max("last_entry").over(Window.partitionBy(*ISSUE_ID))))
    return (entries.withColumn("project", F.regexp_replace("issue_key", r"-[^-]*\z", ""))
            .groupBy("server_id", "project", "sprint_key")
            .agg(F.min("sprint").alias("sprint"),
                 F.count(F.lit(1)).alias("entered_issues"),
                 F.count_if("completed").alias("completed_issues"),
                 F.count_if(~F.col("completed") & (F.col("other_entry") > F.col("first_entry")))
                 .alias("carried_over_issues"))
            .drop("sprint_key"))
