"""Change-log operators: sprint entries, reopenings and per-issue milestones.

A change row is one changed field.  Text tests ignore case and trailing
spaces; issue keys compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.text import text_is, text_key

ISSUE_ID = ["server_id", "issue_key"]


def _empty(c: str) -> Column:
    return F.rtrim(F.col(c)) == F.lit("")


def _empty_or_none(c: str) -> Column:
    return F.col(c).isNull() | text_key(c).isin("", "none")


def sprint_entry(none_is_empty: bool = False) -> Column:
    """A SPRINT change from no sprint to a sprint.

    By default "no sprint" is the empty text only, as the loader stores it;
    a move from ``'None'`` (a NULL the loader turned into text) is not an
    entry.  ``none_is_empty=True`` also treats ``'None'`` and NULL as empty.
    """
    if none_is_empty:
        moved = _empty_or_none("from_text") & ~_empty_or_none("to_text")
    else:
        moved = _empty("from_text") & ~_empty("to_text")
    return text_is("field", "SPRINT") & moved


def transition(old: str, new: str, field: str | None = None) -> Column:
    """A change from ``old`` to ``new``, optionally of one field."""
    cond = text_is("from_text", old) & text_is("to_text", new)
    return cond & text_is("field", field) if field else cond


def completion() -> Column:
    """A STATUS change from In Progress to Done."""
    return transition("In Progress", "Done", field="STATUS")


def reopening(field: str | None = "STATUS") -> Column:
    """A change from Done back to In Progress (of STATUS unless ``field`` is None)."""
    return transition("Done", "In Progress", field=field)


def sprint_entries(changes: DataFrame) -> DataFrame:
    """Every change that put an issue into a sprint from no sprint, once."""
    return (
        changes.where(sprint_entry())
        .select("server_id", "issue_key", "change_id", "changed_at", "to_text")
        .distinct()
    )


def issue_milestones(changes: DataFrame, none_is_empty: bool = False) -> DataFrame:
    """Latest sprint entry and latest completion per (server_id, issue_key).

    One conditional aggregate, so the change log is scanned once and
    partially aggregated before the shuffle.  Issues with neither milestone
    have no row.
    """
    entry = sprint_entry(none_is_empty)
    done = completion()
    return (
        changes.where(entry | done)
        .groupBy(*ISSUE_ID)
        .agg(
            F.max(F.when(entry, F.col("changed_at"))).alias("sprint_entered_at"),
            F.max(F.when(done, F.col("changed_at"))).alias("done_at"),
        )
    )


def reopen_counts(changes: DataFrame) -> DataFrame:
    """Per issue: change groups that reopened it (Done -> In Progress) and when last."""
    return (
        changes.where(reopening())
        .groupBy(*ISSUE_ID)
        .agg(
            F.count_distinct("change_id").alias("reopenings"),
            F.max("changed_at").alias("last_reopened_at"),
        )
    )


ISSUE_MILESTONES_SQL = """
SELECT server_id, issue_key,
       max(changed_at) FILTER (WHERE lower(rtrim(field)) = 'sprint' AND rtrim(from_text) = ''
                                 AND rtrim(to_text) <> '') AS sprint_entered_at,
       max(changed_at) FILTER (WHERE lower(rtrim(field)) = 'status'
                                 AND lower(rtrim(from_text)) = 'in progress'
                                 AND lower(rtrim(to_text)) = 'done') AS done_at
FROM change_rows
GROUP BY server_id, issue_key
HAVING count(*) FILTER (WHERE (lower(rtrim(field)) = 'sprint' AND rtrim(from_text) = ''
                               AND rtrim(to_text) <> '')
                           OR (lower(rtrim(field)) = 'status'
                               AND lower(rtrim(from_text)) = 'in progress'
                               AND lower(rtrim(to_text)) = 'done')) > 0
"""

SPRINT_ENTRIES_SQL = """
SELECT DISTINCT server_id, issue_key, change_id, changed_at, to_text
FROM change_rows
WHERE lower(rtrim(field)) = 'sprint' AND rtrim(from_text) = '' AND rtrim(to_text) <> ''
"""

REOPEN_COUNTS_SQL = """
SELECT server_id, issue_key, count(DISTINCT change_id) AS reopenings,
       max(changed_at) AS last_reopened_at
FROM change_rows
WHERE lower(rtrim(field)) = 'status' AND lower(rtrim(from_text)) = 'done'
  AND lower(rtrim(to_text)) = 'in progress'
GROUP BY server_id, issue_key
"""
