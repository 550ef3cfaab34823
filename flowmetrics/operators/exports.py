"""Text exports of landed issues: one comma-separated line per issue and one
readable audit line per changed field, in the loader's print format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.text import clean, cut, or_none
from flowmetrics.functions.time import parse_wall_clock, wall_clock_text
from flowmetrics.operators.flatten import explode_changes

KEEP = ["server_id", "project"]


def issue_export_lines(copies: DataFrame) -> DataFrame:
    """One export line per issue copy: two spaces, then fourteen fields
    joined by ','.  Issues whose created or updated time does not parse are
    skipped.  ``copies`` has the page tags and an ``issue`` column."""
    f = F.col("issue.fields")
    created = parse_wall_clock(f.getField("created"))
    updated = parse_wall_clock(f.getField("updated"))
    fields = [
        f.getField("project").getField("key"), F.col("issue.key"),
        f.getField("issuetype").getField("name"), f.getField("summary"),
        f.getField("status").getField("name"), f.getField("priority").getField("name"),
        f.getField("assignee").getField("displayName"),
        f.getField("creator").getField("displayName"),
        f.getField("reporter").getField("displayName"),
        f.getField("duedate"), f.getField("resolution").getField("name"),
        f.getField("resolutiondate"),
    ]
    line = F.concat(F.lit("  "), F.concat_ws(",", *[clean(c) for c in fields],
                                             wall_clock_text(created), wall_clock_text(updated)))
    return (copies.where(created.isNotNull() & updated.isNotNull())
            .select(*KEEP, clean(F.col("issue.key")).alias("issue_key"), line.alias("line")))


def change_audit_lines(copies: DataFrame) -> DataFrame:
    """One audit line per changed field: time, author, field and, unless the
    field is DESCRIPTION, the first 100 characters of the old and new text
    (neither stripped nor escaped).  History entries without an author or
    with an unparseable time are skipped."""
    items = explode_changes(copies.select(*KEEP, "issue"))
    author = F.col("history.author")
    changed = parse_wall_clock(F.col("history.created"))
    field = or_none(F.upper(F.col("item.field")))
    values = F.when(
        field != F.lit("DESCRIPTION"),
        F.concat(F.lit(" from "), cut(or_none(F.col("item.fromString")), 100),
                 F.lit(" to "), cut(or_none(F.col("item.toString")), 100)),
    ).otherwise(F.lit(""))
    line = F.concat(F.lit("     "), wall_clock_text(changed), F.lit(":   "),
                    author.getField("name"), F.lit(" changed "), field, values)
    return (
        items.where(author.isNotNull() & author.getField("name").isNotNull()
                    & changed.isNotNull())
        .select(*KEEP, clean(F.col("issue.key")).alias("issue_key"),
                "history_index", "item_index", line.alias("line"))
    )
