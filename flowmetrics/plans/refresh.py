"""The whole refresh run: load every configured project of every active
server from landed pages, replace its stored issues and changes, then
recompute and store all metrics.

Order of writes: issues, changes, rejects, and only then the metric store.
Each write becomes visible as a whole and is computed from the same inputs,
so a run that stops part-way is recovered by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.fetches import (
    PROJECT,
    answered_pages,
    complete_fetches,
    current_fetches,
    current_pages,
    latest_copies,
)
from flowmetrics.operators.flatten import TAGS
from flowmetrics.operators.metrics import all_metrics
from flowmetrics.plans.landing import (
    landed_change_rows,
    landed_issue_rows,
    quarantine,
)
from flowmetrics.plans.store import TrackerStore
from flowmetrics.sources.registry import project_worklist


def land_once(spark: SparkSession, servers: DataFrame, projects: DataFrame,
              pages: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the loaded project list and the current fetches' issue copies
    to ``work_dir`` and read them back.

    Issues, changes and rejects all derive from these copies; writing them
    once cuts the lineage, so the page scan and the de-duplication window
    run once and every later step sees the same rows.  The project list is
    written first, so selecting the current pages reads a small file instead of
    computing it again.
    """
    worklist = project_worklist(servers, projects)
    current_fetches(pages, worklist).write.mode("overwrite").parquet(f"{work_dir}/loaded")
    loaded = spark.read.parquet(f"{work_dir}/loaded")
    copies = latest_copies(current_pages(pages, loaded)).select(*TAGS, "issue")
    copies.write.mode("overwrite").parquet(f"{work_dir}/copies")
    return spark.read.parquet(f"{work_dir}/copies"), loaded


def refresh(spark: SparkSession, servers: DataFrame, projects: DataFrame,
            pages: DataFrame, store: TrackerStore, as_of, work_dir: str,
            seed_issues: DataFrame | None = None,
            seed_changes: DataFrame | None = None) -> DataFrame:
    """Run the refresh and return the stored metric table.

    ``seed_issues`` / ``seed_changes`` initialise tables that do not exist
    yet (adopting an earlier snapshot); existing tables are used as they are.
    """
    copies, loaded = land_once(spark, servers, projects, pages, work_dir)
    store_copies(store, copies, loaded, seed_issues, seed_changes)
    store.overwrite("metrics", all_metrics(store.read("issues"), store.read("changes"),
                                           servers, as_of))
    return store.read("metrics")


def store_copies(store: TrackerStore, copies: DataFrame, loaded: DataFrame,
                 seed_issues: DataFrame | None = None,
                 seed_changes: DataFrame | None = None) -> None:
    """Store issues, changes and rejects of the ``loaded`` projects' issue ``copies``.

    Each table takes its flattened rows in one write that sets the rejected ones
    apart, so nothing is flattened twice.
    """
    store.replace_projects("issues", landed_issue_rows(copies), loaded, seed_issues)
    store.replace_projects("changes", landed_change_rows(copies), loaded, seed_changes)
    store.overwrite("rejects", quarantine(store.rejected("issues"), store.rejected("changes")))


def rebuild(spark: SparkSession, servers: DataFrame, projects: DataFrame,
            pages: DataFrame, store: TrackerStore, as_of, work_dir: str) -> DataFrame:
    """Start all stored tables anew and refill them from landed pages alone.

    Returns the new metric table.  Nothing the store held before matters,
    and a project without a landed fetch ends without rows.
    """
    store.reset()
    return refresh(spark, servers, projects, pages, store, as_of, work_dir)


def _rows_per_project(issues: DataFrame, changes: DataFrame, when: str) -> DataFrame:
    """Stored issue and change rows of each project, as ``issues_<when>`` and ``changes_<when>``."""
    issues, changes = (rows.groupBy(*PROJECT).agg(F.count(F.lit(1)).alias(f"{name}_{when}"))
                       for name, rows in (("issues", issues), ("changes", changes)))
    return issues.join(changes, PROJECT, "full")


def refresh_from_replies(spark: SparkSession, servers: DataFrame, projects: DataFrame,
                         replies: DataFrame, store: TrackerStore, as_of, work_dir: str,
                         seed_issues: DataFrame, seed_changes: DataFrame) -> DataFrame:
    """Load captured tracker replies and report what happened to each worklist project.

    Only a project whose pages were all answered is replaced.  ``outcome`` is
    ``replaced``, ``emptied`` (all answered, no issues), ``incomplete`` (a
    page after the first has no answer) or ``failed`` (the first has none);
    the latter two keep their stored rows.  The report, which lists the
    failed projects, is also kept as ``outcomes`` below ``work_dir``.
    """
    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    stored = (store.read(name) if store.exists(name) else seed
              for name, seed in (("issues", seed_issues), ("changes", seed_changes)))
    before = landed(_rows_per_project(*stored, "before"), "before")
    worklist = landed(project_worklist(servers, projects).select(*PROJECT), "worklist")
    pages = landed(answered_pages(replies.join(worklist, PROJECT, "left_semi")), "pages")
    loaded = landed(complete_fetches(pages, PROJECT), "loaded")
    copies = landed(latest_copies(pages.join(loaded, PROJECT, "left_semi")).select(*TAGS, "issue"),
                    "copies")
    store_copies(store, copies, loaded, seed_issues, seed_changes)
    issues, changes = store.read("issues"), store.read("changes")
    store.overwrite("metrics", all_metrics(issues, changes, servers, as_of))

    answered = (pages.groupBy(*PROJECT)
                .agg(F.min("startAt").alias("first_page"), F.max(F.size("issues")).alias("most_issues"))
                .join(loaded.withColumn("complete", F.lit(True)), PROJECT, "left"))
    outcome = (F.when(F.col("complete") & (F.col("most_issues") > 0), "replaced")
               .when(F.col("complete"), "emptied")
               .when(F.col("first_page") == 0, "incomplete").otherwise("failed"))
    counts = ["issues_before", "issues_after", "changes_before", "changes_after"]
    return landed(
        worklist.join(answered, PROJECT, "left").join(before, PROJECT, "left")
        .join(_rows_per_project(issues, changes, "after"), PROJECT, "left")
        .select(*PROJECT, outcome.alias("outcome"),
                *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts)), "outcomes")
