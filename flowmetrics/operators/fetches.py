"""Fetch-level operators over landed search pages.

A fetch is the set of pages landed for one (server_id, project) at one
``fetched_at``.  The current fetch of a worklist project is its latest one;
only it is loaded.  Paging faults are expected: pages landed twice, an
issue on two pages, missing pages, empty fetches and refetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.time import parse_wall_clock
from flowmetrics.schemas import SEARCH_RESPONSE

PROJECT = ["server_id", "project"]
FETCH = ["server_id", "project", "fetched_at"]


def fetch_keys(pages: DataFrame) -> DataFrame:
    """(fetch, startAt, total, issue_key) per issue element; an empty page
    gives one row with a NULL key so that its fetch is still seen.  Only the
    issue keys are read from the nested payload."""
    return pages.select(*FETCH, "startAt", "total",
                        F.explode_outer(F.col("issues.key")).alias("issue_key"))


def fetch_summaries(pages: DataFrame) -> DataFrame:
    """Per fetch: reported total (largest), distinct landed keys, distinct pages."""
    return (
        fetch_keys(pages)
        .groupBy(*FETCH)
        .agg(F.max("total").alias("total"),
             F.count_distinct("issue_key").alias("landed"),
             F.count_distinct("startAt").alias("pages"))
    )


def page_gaps(pages: DataFrame) -> DataFrame:
    """Fetches whose distinct landed issues differ from the reported total."""
    return (fetch_summaries(pages).where(F.col("landed") != F.col("total"))
            .select(*FETCH, "total", "landed", "pages"))


def stray_pages(pages: DataFrame, worklist: DataFrame, projects: DataFrame) -> DataFrame:
    """Fetches of projects that are not on the worklist, with the reason.

    ``inactive_server``: the project is configured but its server is not
    active (or unknown); ``not_configured`` otherwise.
    """
    stray = pages.join(worklist.select(*PROJECT), PROJECT, "left_anti")
    configured = projects.select(*PROJECT).distinct().withColumn("configured", F.lit(True))
    return (
        fetch_summaries(stray)
        .join(configured, PROJECT, "left")
        .select(*FETCH,
                F.when(F.col("configured"), F.lit("inactive_server"))
                .otherwise(F.lit("not_configured")).alias("reason"),
                F.col("pages"), F.col("landed").alias("issues"))
    )


def current_fetches(pages: DataFrame, worklist: DataFrame) -> DataFrame:
    """(server_id, project, fetched_at) of each worklist project's latest fetch.

    Reads only the page tags; one row per project, so the result is sized
    like the project configuration.
    """
    return (
        pages.select(*FETCH)
        .join(worklist.select(*PROJECT), PROJECT, "left_semi")
        .groupBy(*PROJECT)
        .agg(F.max("fetched_at").alias("fetched_at"))
    )


def current_pages(pages: DataFrame, current: DataFrame) -> DataFrame:
    """The pages of the current fetches (a broadcast semi-join on the fetch key)."""
    return pages.join(current, FETCH, "left_semi")


def complete_fetches(pages: DataFrame, fetch: list[str] = FETCH) -> DataFrame:
    """Keys of the fetches that have a page at offset 0 and at every further
    multiple of the page size below the reported total."""
    size = F.greatest("maxResults", F.lit(1))
    needed = (F.col("startAt") % size == 0) & ((F.col("startAt") == 0)
                                               | (F.col("startAt") < F.col("total")))
    return (pages.groupBy(*fetch)
            .agg(F.count_distinct(F.when(needed, F.col("startAt"))).alias("there"),
                 F.max(F.ceil(F.col("total") / size)).alias("wanted"))
            .where(F.col("there") >= F.greatest("wanted", F.lit(1)))
            .select(*fetch))


def answered_pages(replies: DataFrame) -> DataFrame:
    """Pages of the tracker replies that hold a whole search result.

    A sign-in page, JSON cut off on the way or an error status is no answer.
    Repeated and retried calls may give the same page again.
    """
    schema = T.StructType([*SEARCH_RESPONSE.fields, T.StructField("broken", T.StringType())])
    page = F.from_json("body", schema, {"columnNameOfCorruptRecord": "broken"})
    return (replies.where("http_status = 200").withColumn("page", page)
            .where("page.broken IS NULL AND page.total IS NOT NULL AND page.issues IS NOT NULL")
            .select(*PROJECT, F.col("responded_at").alias("fetched_at"), "startAt",
                    "page.maxResults", "page.total", "page.issues"))


def failed_fetches(replies: DataFrame, worklist: DataFrame) -> DataFrame:
    """The calls to make again: each page that a worklist project still lacks.

    The page at offset 0 tells how many there are and how large; without it,
    only that one is listed.  ``tries`` counts the attempts made, and
    ``last_status`` is the status of the last one, NULL if there was none.  200
    means that the reply was no search result.
    """
    call = [*PROJECT, "startAt"]
    worklist = worklist.select(*PROJECT)
    replies = replies.join(worklist, PROJECT, "left_semi")
    answered = answered_pages(replies).select(*call, "total", "maxResults")
    first = (answered.where("startAt = 0").groupBy(*PROJECT)
             .agg(F.max("total").alias("total"), F.greatest(F.min("maxResults"), F.lit(1)).alias("size")))
    offsets = F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1, F.col("size"))).otherwise(F.array(F.lit(0)))
    tried = (replies.groupBy(*call)
             .agg(F.count_distinct("attempt").alias("tries"), F.max_by("http_status", "attempt").alias("last_status")))
    return (worklist.join(first, PROJECT, "left").select(*PROJECT, F.explode(offsets).alias("startAt"))
            .join(answered.select(*call), call, "left_anti").join(tried, call, "left")
            .select(*call, F.coalesce("tries", F.lit(0).cast("bigint")).alias("tries"), "last_status"))


def issue_copies(pages: DataFrame) -> DataFrame:
    """One row per issue element with its page position and wall-clock update time."""
    return (
        pages.select(*FETCH, "startAt", F.posexplode("issues").alias("pos", "issue"))
        .withColumn("key", F.col("issue.key"))
        .withColumn("updated_wall", parse_wall_clock(F.col("issue.fields.updated")))
    )


def latest_copies(pages: DataFrame) -> DataFrame:
    """One copy per (server_id, project, issue key) of the given pages: the
    one with the latest updated time (then the later page and position).

    The window is keyed by issue, so a project holding a large share of all
    issues still spreads evenly; ``row_number() = 1`` is planned as a partial
    group limit, which drops pages landed twice before the shuffle.
    """
    w = Window.partitionBy("server_id", "project", "key").orderBy(
        F.col("updated_wall").desc_nulls_last(), F.col("startAt").desc(), F.col("pos").desc())
    return (issue_copies(pages).withColumn("copy_rank", F.row_number().over(w))
            .where(F.col("copy_rank") == 1).drop("copy_rank"))


def latest_page_issues(pages: DataFrame, worklist: DataFrame) -> DataFrame:
    """Each issue of each worklist project's current fetch once, with its
    number of copies and latest wall-clock update time."""
    cur = current_pages(pages, current_fetches(pages, worklist))
    keys = cur.select(*FETCH, F.explode(F.arrays_zip(
        F.col("issues.key").alias("key"),
        F.col("issues.fields.updated").alias("updated"))).alias("e"))
    return (
        keys.groupBy(*FETCH, F.col("e.key").alias("issue_key"))
        .agg(F.count(F.lit(1)).alias("copies"),
             F.max(parse_wall_clock(F.col("e.updated"))).alias("updated_at"))
        .select(*FETCH, "issue_key", "copies", "updated_at")
    )


def compare_landed_vs_stored(pages: DataFrame, worklist: DataFrame,
                             issues: DataFrame) -> DataFrame:
    """Per worklist project with a current fetch: stored, landed, new and
    gone issue keys (keys and project names compare exactly)."""
    current = current_fetches(pages, worklist)
    projects = current.select(*PROJECT)
    landed = (current_pages(pages, current)
              .select(*PROJECT, F.explode(F.col("issues.key")).alias("issue_key"))
              .where(F.col("issue_key").isNotNull())
              .distinct().withColumn("is_landed", F.lit(1)))
    stored = (issues.select(*PROJECT, "issue_key").join(projects, PROJECT, "left_semi")
              .where(F.col("issue_key").isNotNull())
              .distinct().withColumn("is_stored", F.lit(1)))
    both = landed.join(stored, [*PROJECT, "issue_key"], "full")
    stats = both.groupBy(*PROJECT).agg(
        F.count("is_stored").alias("stored_issues"),
        F.count("is_landed").alias("landed_issues"),
        F.count(F.when(F.col("is_stored").isNull(), 1)).alias("new_issues"),
        F.count(F.when(F.col("is_landed").isNull(), 1)).alias("gone_issues"),
    )
    counts = ["stored_issues", "landed_issues", "new_issues", "gone_issues"]
    return (current.select(*PROJECT).join(stats, PROJECT, "left")
            .select(*PROJECT, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in counts]))


def unloaded_projects(worklist: DataFrame, issues: DataFrame, pages: DataFrame) -> DataFrame:
    """Worklist projects with neither stored issues nor any landed fetch.

    Both sides are reduced to distinct project keys first (map-side), so a
    project holding most of the issues costs one row per task.
    """
    stored = issues.select(*PROJECT).distinct()
    landed = pages.select(*PROJECT).distinct()
    return (worklist.select(*PROJECT)
            .join(stored, PROJECT, "left_anti")
            .join(landed, PROJECT, "left_anti"))


_WORKLIST_SQL = """
SELECT DISTINCT p.server_id, p.project FROM tracker_projects p
WHERE p.server_id IN (SELECT server_id FROM tracker_servers
                      WHERE lower(rtrim(server_status)) = 'active')
"""

CURRENT_FETCH_SQL = f"""
SELECT g.server_id, g.project, max(g.fetched_at) AS fetched_at
FROM issue_pages g JOIN ({_WORKLIST_SQL}) w ON w.server_id = g.server_id AND w.project = g.project
GROUP BY g.server_id, g.project
"""

PAGE_GAPS_SQL = """
WITH k AS (SELECT server_id, project, fetched_at, startAt, total,
                  unnest(CASE WHEN len(issues) = 0 THEN [NULL] ELSE issues END).key AS issue_key
           FROM issue_pages)
SELECT server_id, project, fetched_at, max(total) AS total,
       count(DISTINCT issue_key) AS landed, count(DISTINCT startAt) AS pages
FROM k GROUP BY ALL HAVING count(DISTINCT issue_key) <> max(total)
"""

STRAY_PAGES_SQL = f"""
WITH k AS (SELECT server_id, project, fetched_at, startAt,
                  unnest(CASE WHEN len(issues) = 0 THEN [NULL] ELSE issues END).key AS issue_key
           FROM issue_pages g
           WHERE NOT EXISTS (SELECT 1 FROM ({_WORKLIST_SQL}) w
                             WHERE w.server_id = g.server_id AND w.project = g.project))
SELECT server_id, project, fetched_at,
       CASE WHEN EXISTS (SELECT 1 FROM tracker_projects p WHERE p.server_id = k.server_id
                         AND p.project = k.project) THEN 'inactive_server'
            ELSE 'not_configured' END AS reason,
       count(DISTINCT startAt) AS pages, count(DISTINCT issue_key) AS issues
FROM k GROUP BY server_id, project, fetched_at
"""

PROJECT_WORKLIST_SQL = _WORKLIST_SQL

LATEST_PAGE_ISSUES_SQL = f"""
WITH c AS ({CURRENT_FETCH_SQL}),
e AS (SELECT g.server_id, g.project, g.fetched_at, unnest(g.issues) AS i
      FROM issue_pages g JOIN c USING (server_id, project, fetched_at))
SELECT server_id, project, fetched_at, i.key AS issue_key, count(*) AS copies,
       max(CASE WHEN regexp_full_match(i.fields.updated,
                  '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}(Z|[+-]\\d{{2}}:?\\d{{2}})')
                THEN TRY_CAST(substr(i.fields.updated, 1, 19) AS TIMESTAMP) END) AS updated_at
FROM e GROUP BY ALL
"""

COMPARE_LANDED_VS_STORED_SQL = f"""
WITH c AS ({CURRENT_FETCH_SQL}),
l AS (SELECT DISTINCT g.server_id, g.project, unnest(g.issues).key AS issue_key
      FROM issue_pages g JOIN c USING (server_id, project, fetched_at)),
s AS (SELECT DISTINCT r.server_id, r.project, r.issue_key FROM issue_rows r
      JOIN c USING (server_id, project))
SELECT c.server_id, c.project,
  (SELECT count(DISTINCT issue_key) FROM s WHERE s.server_id = c.server_id AND s.project = c.project) AS stored_issues,
  (SELECT count(DISTINCT issue_key) FROM l WHERE l.server_id = c.server_id AND l.project = c.project) AS landed_issues,
  (SELECT count(DISTINCT issue_key) FROM l WHERE l.server_id = c.server_id AND l.project = c.project
     AND l.issue_key NOT IN (SELECT s.issue_key FROM s WHERE s.server_id = c.server_id
                             AND s.project = c.project AND s.issue_key IS NOT NULL)) AS new_issues,
  (SELECT count(DISTINCT issue_key) FROM s WHERE s.server_id = c.server_id AND s.project = c.project
     AND s.issue_key NOT IN (SELECT l.issue_key FROM l WHERE l.server_id = c.server_id
                             AND l.project = c.project AND l.issue_key IS NOT NULL)) AS gone_issues
FROM c
"""

UNLOADED_PROJECTS_SQL = f"""
SELECT w.server_id, w.project FROM ({_WORKLIST_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM issue_rows r WHERE r.server_id = w.server_id AND r.project = w.project)
  AND NOT EXISTS (SELECT 1 FROM issue_pages g WHERE g.server_id = w.server_id AND g.project = w.project)
"""
