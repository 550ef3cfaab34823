"""Data-quality operators: table rule checks with reasons, quarantine of
landed rows, and consistency checks across the stored tables.

The stored tables carry NOT NULL and width rules (widths in Unicode code
points).  Parquet enforces neither, so rows are checked here and rejected
rows are kept apart with the reasons, instead of failing a whole write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.changes import ISSUE_ID
from flowmetrics.operators.joins import may_match
from flowmetrics.schemas import (
    CHANGE_WIDTHS,
    CHANGES,
    ISSUE_WIDTHS,
    ISSUES,
    METRIC_NOT_NULL,
    METRIC_WIDTHS,
)


def reasons_of(checks: list[tuple[Column, str]]) -> Column:
    """Sorted distinct codes of the checks that fail (an empty array if none)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when(failed, F.lit(code)) for failed, code in checks
    ]))))


def rule_checks(not_null: list[str], widths: dict[str, int]) -> list[tuple[Column, str]]:
    checks = [(F.col(c).isNull(), f"null:{c}") for c in not_null]
    checks += [(F.length(c) > n, f"too_long:{c}") for c, n in widths.items()]
    return checks


def rule_violations(df: DataFrame, not_null: list[str], widths: dict[str, int]) -> DataFrame:
    """Rows of ``df`` that break a rule, with a ``reasons`` array; repeats are
    reported each time.  A single narrow pass, no shuffle."""
    return (df.withColumn("reasons", reasons_of(rule_checks(not_null, widths)))
            .where(F.size("reasons") > 0))


def validate_issue_rows(issues: DataFrame) -> DataFrame:
    return rule_violations(issues, ISSUES.fieldNames(), ISSUE_WIDTHS)


def validate_change_rows(changes: DataFrame) -> DataFrame:
    return rule_violations(changes, CHANGES.fieldNames(), CHANGE_WIDTHS)


def validate_metric_store(metrics: DataFrame) -> DataFrame:
    return rule_violations(metrics, METRIC_NOT_NULL, METRIC_WIDTHS)


# Codes of the landing quarantine.
BAD_TIME, NULL_AUTHOR, BAD_CHANGE_ID, TOO_LONG = (
    "bad_time", "null_author", "bad_change_id", "too_long")


def issue_row_reasons() -> Column:
    """Quarantine codes of a flattened issue row (values already cleaned)."""
    return reasons_of([
        (F.col("created_at").isNull() | F.col("updated_at").isNull(), BAD_TIME),
        ((F.length("issue_key") > 50) | (F.length("status") > 50)
         | (F.length("assignee") > 50) | (F.length("summary") > 500), TOO_LONG),
    ])


def change_row_reasons(history: Column) -> Column:
    """Quarantine codes of a flattened change row (values already cleaned)."""
    author = history.getField("author")
    return reasons_of([
        (F.col("changed_at").isNull(), BAD_TIME),
        (author.isNull() | author.getField("name").isNull(), NULL_AUTHOR),
        (F.col("change_id").isNull(), BAD_CHANGE_ID),
        ((F.length("issue_key") > 50) | (F.length("author") > 50)
         | (F.length("field") > 50), TOO_LONG),
    ])


# ----------------------------------------------------- cross-table checks

# Short columns that tell nearly all changes apart.
CHANGE_KEY = ["server_id", "project", "issue_key", "change_id", "field", "to_id"]


def distinct_change_rows(changes: DataFrame) -> DataFrame:
    """The change log with rows equal in every column kept once.

    A row whose ``CHANGE_KEY`` occurs once has no equal and needs no shuffle.
    Only the other rows are shuffled with their long texts and compared in full.
    """
    keyed = changes.withColumn("key_hash", F.xxhash64(*CHANGE_KEY))
    repeated = keyed.groupBy("key_hash").count().where("count > 1")
    single = may_match(keyed, repeated, ["key_hash"], "left_anti")
    others = may_match(keyed, repeated, ["key_hash"])
    return single.drop("key_hash").unionAll(others.drop("key_hash").distinct())


def mended_changes(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """Every change of a stored issue once, under each project name the issue is stored with.

    Changes are equal if all columns but the project are.  Loads replace a
    project's changes by this name, so changes stored under another would stay
    for ever.
    """
    names = issues.select(*ISSUE_ID, "project").distinct()
    # Joined first, equal rows already lie together, so the changes are shuffled once.
    return changes.drop("project").join(names, ISSUE_ID).select(*CHANGES.fieldNames()).distinct()


def missing_issues(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """The ids of issues that have changes but are not stored, once each."""
    return changes.select(*ISSUE_ID).distinct().join(issues.select(*ISSUE_ID), ISSUE_ID, "left_anti")


def changes_without_issue(changes: DataFrame, missing: DataFrame) -> DataFrame:
    """Changes of the ``missing_issues``, once each, as they are."""
    gone = missing.toDF(*(f"missing_{c}" for c in ISSUE_ID))
    same = [F.col(c).eqNullSafe(F.col(f"missing_{c}")) for c in ISSUE_ID]
    return changes.join(gone, same, "left_semi").distinct()


def orphan_changes(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """Change rows whose (server_id, issue_key) has no stored issue, per
    (server_id, project, issue_key)."""
    known = issues.select("server_id", "issue_key").distinct()
    return (
        changes.join(known, ["server_id", "issue_key"], "left_anti")
        .groupBy("server_id", "project", "issue_key")
        .agg(F.count(F.lit(1)).alias("change_rows"),
             F.min("changed_at").alias("first_changed_at"),
             F.max("changed_at").alias("last_changed_at"))
    )


def reused_issue_keys(issues: DataFrame) -> DataFrame:
    """Issue keys present on two or more servers."""
    return (
        issues.select("issue_key", "server_id").distinct()
        .groupBy("issue_key").agg(F.count(F.lit(1)).alias("servers"))
        .where(F.col("servers") >= 2)
    )


def project_name_mismatches(issues: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows stored under another project name than their issue's."""
    issue_projects = (issues.select("server_id", "issue_key",
                                    F.col("project").alias("configured_project"))
                      .distinct())
    pairs = (changes.select("server_id", "issue_key",
                            F.col("project").alias("history_project"))
             .join(issue_projects, ["server_id", "issue_key"])
             .where(F.col("configured_project") != F.col("history_project")))
    return (pairs.groupBy("server_id", "configured_project", "history_project")
            .agg(F.count_distinct("issue_key").alias("issues"),
                 F.count(F.lit(1)).alias("change_rows")))


def _rules_sql(table: str, cols: list[str], not_null: list[str], widths: dict[str, int]) -> str:
    parts = [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in not_null]
    parts += [f"CASE WHEN length({c}) > {n} THEN 'too_long:{c}' END" for c, n in widths.items()]
    arr = f"list_sort(list_distinct(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)))"
    return f"""
SELECT * FROM (SELECT {', '.join(cols)}, {arr} AS reasons FROM {table})
WHERE len(reasons) > 0
"""


VALIDATE_ISSUE_ROWS_SQL = _rules_sql("issue_rows", ISSUES.fieldNames(), ISSUES.fieldNames(),
                                     ISSUE_WIDTHS)
VALIDATE_CHANGE_ROWS_SQL = _rules_sql("change_rows", CHANGES.fieldNames(),
                                      CHANGES.fieldNames(), CHANGE_WIDTHS)
VALIDATE_METRIC_STORE_SQL = _rules_sql(
    "metric_store", ["customer", "metric", "submetric", "key1", "key2", "value1", "value2",
                     "computed_at"], METRIC_NOT_NULL, METRIC_WIDTHS)

DISTINCT_CHANGE_ROWS_SQL = "SELECT DISTINCT * FROM change_rows"

ORPHAN_CHANGES_SQL = """
SELECT server_id, project, issue_key, count(*) AS change_rows,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM change_rows c
WHERE NOT EXISTS (SELECT 1 FROM issue_rows i WHERE i.server_id = c.server_id
                  AND i.issue_key = c.issue_key)
GROUP BY server_id, project, issue_key
"""

REUSED_ISSUE_KEYS_SQL = """
SELECT issue_key, count(DISTINCT server_id) AS servers FROM issue_rows
GROUP BY issue_key HAVING count(DISTINCT server_id) >= 2
"""

PROJECT_NAME_MISMATCHES_SQL = """
SELECT c.server_id, i.project AS configured_project, c.project AS history_project,
       count(DISTINCT c.issue_key) AS issues, count(*) AS change_rows
FROM change_rows c
JOIN (SELECT DISTINCT server_id, issue_key, project FROM issue_rows) i
  ON i.server_id = c.server_id AND i.issue_key = c.issue_key AND i.project <> c.project
GROUP BY ALL
"""
