"""Flatten landed search pages into stored issue rows and change rows.

A page holds up to ``maxResults`` issues; each issue nests its changelog as
histories (one per change group) of items (one per changed field).  The
default rules are the loader's: text is cleaned (``'None'`` for NULL, outer
whitespace stripped, commas escaped), change values are cut to 500
characters after escaping, and times keep their wall clock with the UTC
offset dropped.  ``lossless=True`` keeps values exactly as landed.

Unnesting uses ``explode``/``posexplode`` only: it is narrow, so flattening
never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.text import clean, cut
from flowmetrics.functions.time import parse_wall_clock

TAGS = ["server_id", "project"]
# History ids are stored as integers when they are optionally signed
# decimal integers.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def issue_values(issue: Column, lossless: bool = False) -> list[Column]:
    """The six payload-derived columns of a stored issue row."""
    f = issue.getField("fields")
    raw = {
        "issue_key": issue.getField("key"),
        "status": f.getField("status").getField("name"),
        "assignee": f.getField("assignee").getField("displayName"),
        "summary": f.getField("summary"),
    }
    text = [(v if lossless else clean(v)).alias(k) for k, v in raw.items()]
    return text + [
        parse_wall_clock(f.getField("created")).alias("created_at"),
        parse_wall_clock(f.getField("updated")).alias("updated_at"),
    ]


def change_id_of(history: Column) -> Column:
    hid = history.getField("id")
    return F.when(hid.rlike(INTEGER_TEXT), hid.try_cast("bigint"))


def change_values(issue_key: Column, history: Column, item: Column,
                  lossless: bool = False) -> list[Column]:
    """The nine payload-derived columns of a stored change row."""
    author = history.getField("author").getField("name")
    field = F.upper(item.getField("field"))
    if lossless:
        values = [author, issue_key, field, item.getField("from"),
                  item.getField("fromString"), item.getField("to"),
                  item.getField("toString")]
    else:
        # The loader stored the old display text in place of the old id.
        values = [clean(author), clean(issue_key), clean(field),
                  cut(clean(item.getField("fromString")), 500),
                  cut(clean(item.getField("fromString")), 500),
                  cut(clean(item.getField("to")), 500),
                  cut(clean(item.getField("toString")), 500)]
    names = ["author", "issue_key", "field", "from_id", "from_text", "to_id", "to_text"]
    named = dict(zip(names, values))
    return [
        change_id_of(history).alias("change_id"),
        named["author"].alias("author"),
        named["issue_key"].alias("issue_key"),
        parse_wall_clock(history.getField("created")).alias("changed_at"),
        named["field"].alias("field"),
        named["from_id"].alias("from_id"),
        named["from_text"].alias("from_text"),
        named["to_id"].alias("to_id"),
        named["to_text"].alias("to_text"),
    ]


def explode_issues(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per issue element: ``keep`` columns plus ``issue``."""
    keep = keep or TAGS
    return pages.select(*keep, F.explode("issues").alias("issue"))


def explode_changes(issues: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per changelog item of an ``issue`` column, with 1-based
    ``history_index`` and ``item_index``; no histories or items give no rows."""
    keep = keep or TAGS
    histories = issues.select(
        *keep, F.col("issue"),
        F.posexplode(F.col("issue.changelog.histories")).alias("h_pos", "history"))
    return histories.select(
        *keep, F.col("issue"), F.col("history"),
        (F.col("h_pos") + 1).cast("int").alias("history_index"),
        F.posexplode(F.col("history.items")).alias("i_pos", "item"),
    ).withColumn("item_index", (F.col("i_pos") + 1).cast("int")).drop("i_pos")


def flatten_issues(pages: DataFrame, lossless: bool = False) -> DataFrame:
    """Every issue element of every page as a stored issue row (no de-duplication)."""
    return explode_issues(pages).select(*TAGS, *issue_values(F.col("issue"), lossless))


def flatten_changelog(pages: DataFrame, lossless: bool = False) -> DataFrame:
    """Every changelog item of every page as a stored change row."""
    items = explode_changes(explode_issues(pages))
    return items.select(*TAGS, *change_values(F.col("issue.key"), F.col("history"),
                                              F.col("item"), lossless))


# Characters Python's str.strip() removes, spelled out for DuckDB's regex
# engine, whose \s is ASCII only.
_WS = r"[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})"


def clean_sql(expr: str) -> str:
    return (f"replace(regexp_replace(coalesce({expr}, 'None'), '^{_WS}+|{_WS}+$', '', 'g'),"
            f" ',', '\\,')")


def wall_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{_ISO}') "
            f"THEN TRY_CAST(substr({expr}, 1, 19) AS TIMESTAMP) END")


FLATTEN_ISSUES_SQL = f"""
WITH i AS (SELECT server_id, project, unnest(issues) AS issue FROM issue_pages)
SELECT server_id, project,
  {clean_sql('issue.key')} AS issue_key,
  {clean_sql('issue.fields.status.name')} AS status,
  {clean_sql('issue.fields.assignee.displayName')} AS assignee,
  {clean_sql('issue.fields.summary')} AS summary,
  {wall_sql('issue.fields.created')} AS created_at,
  {wall_sql('issue.fields.updated')} AS updated_at
FROM i
"""

FLATTEN_CHANGELOG_SQL = f"""
WITH i AS (SELECT server_id, project, unnest(issues) AS issue FROM issue_pages),
h AS (SELECT server_id, project, issue.key AS k, unnest(issue.changelog.histories) AS hist FROM i),
t AS (SELECT server_id, project, k, hist, unnest(hist.items) AS it FROM h)
SELECT server_id, project,
  CASE WHEN regexp_full_match(hist.id, '[+-]?[0-9]+') THEN TRY_CAST(hist.id AS BIGINT) END AS change_id,
  {clean_sql('hist.author.name')} AS author,
  {clean_sql('k')} AS issue_key,
  {wall_sql('hist.created')} AS changed_at,
  {clean_sql('upper(it.field)')} AS field,
  substr({clean_sql('it.fromString')}, 1, 500) AS from_id,
  substr({clean_sql('it.fromString')}, 1, 500) AS from_text,
  substr({clean_sql('it."to"')}, 1, 500) AS to_id,
  substr({clean_sql('it.toString')}, 1, 500) AS to_text
FROM t
"""

FLATTEN_ISSUES_LOSSLESS_SQL = f"""
WITH i AS (SELECT server_id, project, unnest(issues) AS issue FROM issue_pages)
SELECT server_id, project, issue.key AS issue_key, issue.fields.status.name AS status,
  issue.fields.assignee.displayName AS assignee, issue.fields.summary AS summary,
  {wall_sql('issue.fields.created')} AS created_at,
  {wall_sql('issue.fields.updated')} AS updated_at
FROM i
"""

FLATTEN_CHANGELOG_LOSSLESS_SQL = f"""
WITH i AS (SELECT server_id, project, unnest(issues) AS issue FROM issue_pages),
h AS (SELECT server_id, project, issue.key AS k, unnest(issue.changelog.histories) AS hist FROM i),
t AS (SELECT server_id, project, k, hist, unnest(hist.items) AS it FROM h)
SELECT server_id, project,
  CASE WHEN regexp_full_match(hist.id, '[+-]?[0-9]+') THEN TRY_CAST(hist.id AS BIGINT) END AS change_id,
  hist.author.name AS author, k AS issue_key, {wall_sql('hist.created')} AS changed_at,
  upper(it.field) AS field, it."from" AS from_id, it.fromString AS from_text,
  it."to" AS to_id, it.toString AS to_text
FROM t
"""
