"""From landed pages to the rows that replace stored projects.

The worklist decides which fetches count; each worklist project's latest
fetch is its current fetch; each issue key of a current fetch is taken
once (its latest copy).  Flattened rows carry quarantine reasons, so valid
rows and rejects come out of one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.fetches import (
    CURRENT_FETCH_SQL,
    PROJECT,
    current_fetches,
    current_pages,
    latest_copies,
)
from flowmetrics.operators.flatten import (
    TAGS,
    clean_sql,
    wall_sql,
    change_values,
    explode_changes,
    issue_values,
)
from flowmetrics.operators.quality import change_row_reasons, issue_row_reasons
from flowmetrics.schemas import CHANGES, ISSUES
from flowmetrics.sources.registry import project_worklist


@dataclass
class Landing:
    """The current fetches and their de-duplicated issue copies."""

    current: DataFrame   # server_id, project, fetched_at (one row per loaded project)
    copies: DataFrame    # one row per (server_id, project, key): tags + ``issue``


def land(servers: DataFrame, projects: DataFrame, pages: DataFrame) -> Landing:
    worklist = project_worklist(servers, projects)
    current = current_fetches(pages, worklist)
    copies = latest_copies(current_pages(pages, current))
    return Landing(current=current, copies=copies.select(*TAGS, "issue"))


def landed_issue_rows(copies: DataFrame) -> DataFrame:
    """Stored issue rows of the copies, plus their quarantine ``reasons``."""
    return (copies.select(*TAGS, *issue_values(F.col("issue")))
            .withColumn("reasons", issue_row_reasons()))


def landed_change_rows(copies: DataFrame) -> DataFrame:
    """Stored change rows of the copies (project = configured name), with
    1-based positions and quarantine ``reasons``."""
    items = explode_changes(copies.select(*TAGS, "issue"))
    return (items.select(*TAGS, *change_values(F.col("issue.key"), F.col("history"),
                                               F.col("item")),
                         "history_index", "item_index", "history")
            .withColumn("reasons", change_row_reasons(F.col("history")))
            .drop("history"))


def quarantine(issue_rows: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Landed rows that break the stored tables' rules, with their reasons."""
    null_int = F.lit(None).cast("int")
    issues = issue_rows.where(F.size("reasons") > 0).select(
        F.lit("issue").alias("kind"), *PROJECT, "issue_key",
        null_int.alias("history_index"), null_int.alias("item_index"), "reasons")
    changes = change_rows.where(F.size("reasons") > 0).select(
        F.lit("change").alias("kind"), *PROJECT, "issue_key",
        "history_index", "item_index", "reasons")
    return issues.unionByName(changes)


def valid_issue_rows(issue_rows: DataFrame) -> DataFrame:
    return issue_rows.where(F.size("reasons") == 0).select(*ISSUES.fieldNames())


def valid_change_rows(change_rows: DataFrame) -> DataFrame:
    return change_rows.where(F.size("reasons") == 0).select(*CHANGES.fieldNames())


def replace_loaded_projects(stored: DataFrame, loaded: DataFrame, fresh: DataFrame
                            ) -> DataFrame:
    """Stored rows of projects that were not loaded, unchanged (repeats
    kept), plus the fresh rows of the loaded ones.  A loaded project with no
    fresh rows ends empty.  ``loaded`` is one row per project, so it is
    broadcast and the stored table is filtered without a shuffle."""
    kept = stored.join(loaded.select(*PROJECT), PROJECT, "left_anti")
    return kept.unionByName(fresh)


def load_issue_snapshot(stored: DataFrame, landing: Landing) -> DataFrame:
    """The new issue table as rows (no write)."""
    return replace_loaded_projects(
        stored, landing.current, valid_issue_rows(landed_issue_rows(landing.copies)))


def load_change_log(stored: DataFrame, landing: Landing) -> DataFrame:
    """The new change table as rows (no write)."""
    return replace_loaded_projects(
        stored, landing.current, valid_change_rows(landed_change_rows(landing.copies)))


# ------------------------------------------------- check SQL (DuckDB)
# The same results stated over the raw tables: current fetch by max
# fetched_at, latest copy by a window, replacement by NOT EXISTS.


_COPIES_SQL = f"""
c AS ({CURRENT_FETCH_SQL}),
e AS (SELECT g.server_id, g.project, g.startAt, unnest(g.issues) AS i,
             unnest(range(len(g.issues))) AS pos
      FROM issue_pages g JOIN c USING (server_id, project, fetched_at)),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY server_id, project, i.key
               ORDER BY {wall_sql('i.fields.updated')} DESC NULLS LAST, startAt DESC,
                        pos DESC) AS rn FROM e) WHERE rn = 1)
"""

_LANDED_ISSUES_SQL = f"""
SELECT server_id, project, {clean_sql('i.key')} AS issue_key,
  {clean_sql('i.fields.status.name')} AS status,
  {clean_sql('i.fields.assignee.displayName')} AS assignee,
  {clean_sql('i.fields.summary')} AS summary,
  {wall_sql('i.fields.created')} AS created_at, {wall_sql('i.fields.updated')} AS updated_at
FROM w
"""

_LANDED_CHANGES_SQL = f"""
SELECT server_id, project, k, hidx, hist, unnest(hist.items) AS it,
       unnest(range(1, len(hist.items) + 1)) AS iidx
FROM (SELECT server_id, project, i.key AS k, unnest(i.changelog.histories) AS hist,
             unnest(range(1, len(i.changelog.histories) + 1)) AS hidx FROM w)
"""

_CHANGE_VALUES_SQL = f"""
  CASE WHEN regexp_full_match(hist.id, '[+-]?[0-9]+') THEN TRY_CAST(hist.id AS BIGINT) END
    AS change_id,
  {clean_sql('hist.author.name')} AS author, {clean_sql('k')} AS issue_key,
  {wall_sql('hist.created')} AS changed_at, {clean_sql('upper(it.field)')} AS field,
  substr({clean_sql('it.fromString')}, 1, 500) AS from_id,
  substr({clean_sql('it.fromString')}, 1, 500) AS from_text,
  substr({clean_sql('it."to"')}, 1, 500) AS to_id,
  substr({clean_sql('it.toString')}, 1, 500) AS to_text
"""

LOAD_ISSUE_SNAPSHOT_SQL = f"""
WITH {_COPIES_SQL}, f AS ({_LANDED_ISSUES_SQL})
SELECT * FROM issue_rows r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.server_id = r.server_id AND c.project = r.project)
UNION ALL
SELECT * FROM f
WHERE created_at IS NOT NULL AND updated_at IS NOT NULL AND length(issue_key) <= 50
  AND length(status) <= 50 AND length(assignee) <= 50 AND length(summary) <= 500
"""

LOAD_CHANGE_LOG_SQL = f"""
WITH {_COPIES_SQL}, x AS ({_LANDED_CHANGES_SQL}),
f AS (SELECT server_id, project, {_CHANGE_VALUES_SQL},
             hist.author IS NULL OR hist.author.name IS NULL AS no_author FROM x)
SELECT * FROM change_rows r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.server_id = r.server_id AND c.project = r.project)
UNION ALL
SELECT server_id, project, change_id, author, issue_key, changed_at, field, from_id, from_text,
       to_id, to_text FROM f
WHERE changed_at IS NOT NULL AND NOT no_author AND change_id IS NOT NULL
  AND length(issue_key) <= 50 AND length(author) <= 50 AND length(field) <= 50
"""

QUARANTINE_PAGE_ROWS_SQL = f"""
WITH {_COPIES_SQL}, x AS ({_LANDED_CHANGES_SQL}),
fi AS ({_LANDED_ISSUES_SQL}),
fc AS (SELECT server_id, project, hidx, iidx, {_CHANGE_VALUES_SQL},
              hist.author IS NULL OR hist.author.name IS NULL AS no_author FROM x),
r AS (
  SELECT 'issue' AS kind, server_id, project, issue_key, NULL::INTEGER AS history_index,
         NULL::INTEGER AS item_index,
         list_sort(list_filter([
           CASE WHEN created_at IS NULL OR updated_at IS NULL THEN 'bad_time' END,
           CASE WHEN length(issue_key) > 50 OR length(status) > 50 OR length(assignee) > 50
                  OR length(summary) > 500 THEN 'too_long' END], lambda v: v IS NOT NULL))
           AS reasons
  FROM fi
  UNION ALL
  SELECT 'change', server_id, project, issue_key, CAST(hidx AS INTEGER), CAST(iidx AS INTEGER),
         list_sort(list_filter([
           CASE WHEN changed_at IS NULL THEN 'bad_time' END,
           CASE WHEN no_author THEN 'null_author' END,
           CASE WHEN change_id IS NULL THEN 'bad_change_id' END,
           CASE WHEN length(issue_key) > 50 OR length(author) > 50 OR length(field) > 50
                THEN 'too_long' END], lambda v: v IS NOT NULL))
  FROM fc)
SELECT * FROM r WHERE len(reasons) > 0
"""
