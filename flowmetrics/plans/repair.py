"""Mend the stored change log, which earlier loads filled with copies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowmetrics.operators.quality import changes_without_issue, mended_changes, missing_issues
from flowmetrics.plans.store import TrackerStore
from flowmetrics.session import new_run_dir


def repair_change_log(store: TrackerStore, issues: DataFrame) -> DataFrame:
    """Replace the stored changes by mended ones and return them.

    Changes of issues that ``issues`` lacks move to the table ``orphans``, which
    keeps what earlier runs put there.  It is written first, so a run that stops
    half-way loses nothing and can be repeated.
    """
    changes = store.read("changes")
    # Written first, the few ids are known to be small and the change log is not shuffled to find their rows.
    missing, path = missing_issues(changes, issues), new_run_dir(store.spark, "missing-issues")
    missing.write.parquet(path)
    orphans = changes_without_issue(changes, store.spark.read.schema(missing.schema).parquet(path))
    if store.exists("orphans"):
        orphans = orphans.unionByName(store.read("orphans")).distinct()
    store.overwrite("orphans", orphans)
    store.overwrite("changes", mended_changes(changes, issues))
    return store.read("changes")
