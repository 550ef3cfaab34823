"""Fetch issue pages with changelogs from the live trackers.

Calls run on the executors in parallel and nothing passes through the Spark
driver: first one call per worklist project (its first page reports the
total), then one call per remaining page offset, spread over all tasks.
Every page becomes one row tagged with the configured server and project
and with one ``fetched_at`` per fetch; the JSON body is decoded by Spark
with the declared schema.  Calls that fail are made again, and only these.  A
project of which a call still fails yields no rows, so loading leaves its
stored rows untouched, and is listed with what went wrong.

The HTTP call is a small, replaceable ``transport`` so that tests and other
deployments can supply their own.
"""

from __future__ import annotations

import base64
import datetime as _dt
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.schemas import PAGES, SEARCH_RESPONSE
from flowmetrics.sources.registry import active_servers

# (server row as dict, project, startAt, maxResults) -> JSON text of one page
Transport = Callable[[dict, str, int, int], str]

RAW_PAGE_DDL = ("server_id long, project string, fetched_at string, startAt int, "
                "maxResults int, total int, tries int, error string, body string")


class Fetch(NamedTuple):
    """What came of fetching a worklist."""

    pages: DataFrame   # landed pages of the projects that were fetched completely
    failed: DataFrame  # server_id, project, startAt, tries, error of each call that never succeeded


def quoted(name: str) -> str:
    """A project name as a quoted value of the tracker's query language."""
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"'


def http_transport(server: dict, project: str, start_at: int, max_results: int) -> str:
    """One search call with basic auth; the token is read from the
    environment variable the registry names."""
    jql = f"project = {quoted(project)}"
    query = urllib.parse.urlencode({"jql": jql, "startAt": start_at,
                                    "maxResults": max_results, "expand": "changelog"})
    url = f"{server['url'].rstrip('/')}/rest/api/2/search?{query}"
    token = os.environ.get(server["token_env"] or "", "")
    auth = base64.b64encode(f"{server['username']}:{token}".encode()).decode()
    request = urllib.request.Request(url, headers={"Authorization": f"Basic {auth}",
                                                   "Accept": "application/json"})
    with urllib.request.urlopen(request, timeout=60) as response:
        return response.read().decode("utf-8")


def _page_caller(transport: Transport, page_size: int, tries: int):
    """Fetch one page per input row; a failed call gives a row with its ``error``."""
    def call(task: dict) -> tuple:
        start = int(task["startAt"])
        try:
            body = transport(task, task["project"], start, page_size)
            page = json.loads(body)
            if not isinstance(page, dict) or "total" not in page or "issues" not in page:
                raise ValueError("the reply is no search result")
            found = (int(page.get("startAt") or start), int(page.get("maxResults") or page_size), int(page["total"]), tries, None, body)
        except (OSError, ValueError) as error:
            found = (start, page_size, None, tries, f"{type(error).__name__}: {error}", None)
        return task["server_id"], task["project"], task["fetched_at"], *found

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([call(task) for task in batch.to_dict("records")],
                               columns=["server_id", "project", "fetched_at", "startAt", "maxResults", "total",
                                        "tries", "error", "body"])
    return fetch


def fetch_projects(servers: DataFrame, worklist: DataFrame, landing_dir: str,
                   transport: Transport = http_transport, page_size: int = 50,
                   tasks: int | None = None, tries: int = 3) -> Fetch:
    """Fetch every worklist project page by page and land the replies under ``landing_dir``.

    Two phases keep all calls parallel: the first page of each project (which
    reports the total), then every remaining page offset as its own task row,
    so a project holding most of the issues is fetched by many tasks at once.
    Within a phase, calls that failed are made again in further rounds, up to
    ``tries`` times.  Each round is written before it is used, so lazy
    evaluation never repeats a call.  A project with a failed call is left out
    of the pages, so loading keeps its stored rows.
    """
    spark = worklist.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    active = active_servers(servers).select("server_id", "url", "username", "token_env")
    fetched_at = _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")

    def replies(calls: DataFrame, phase: str) -> DataFrame:
        """The last reply to each of the ``calls`` (server_id, project, fetched_at, startAt)."""
        rounds = []
        for number in range(1, tries + 1):
            path = f"{landing_dir}/{phase}/round={number}"
            (calls.join(active, "server_id").repartition(tasks)
             .mapInPandas(_page_caller(transport, page_size, number), RAW_PAGE_DDL).write.mode("overwrite").parquet(path))
            rounds.append(spark.read.schema(RAW_PAGE_DDL).parquet(path))
            calls = rounds[-1].where("error IS NOT NULL").select("server_id", "project", "fetched_at", "startAt")
            if calls.isEmpty():
                break
        return reduce(DataFrame.unionByName, [*(r.where("error IS NULL") for r in rounds[:-1]), rounds[-1]])

    first = replies(worklist.select("server_id", "project").distinct()
                    .select("*", F.lit(fetched_at).alias("fetched_at"), F.lit(0).alias("startAt")), "first")
    rest = replies(first.where(F.col("total") > F.col("maxResults"))
                   .select("server_id", "project", "fetched_at", F.explode(F.sequence(
                       F.col("maxResults"), F.col("total") - 1, F.col("maxResults"))).alias("startAt")), "rest")
    raw = first.unionByName(rest)
    failed = raw.where("error IS NOT NULL").select("server_id", "project", "startAt", "tries", "error")
    parsed = (raw.join(failed.select("server_id", "project").distinct(), ["server_id", "project"], "left_anti")
              .withColumn("page", F.from_json("body", SEARCH_RESPONSE)))
    pages = parsed.select(
        "server_id", "project", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "startAt", "maxResults", "total", F.col("page.issues").alias("issues"))
    return Fetch(pages.select(*PAGES.fieldNames()), failed)


def fetch_issue_pages(servers: DataFrame, worklist: DataFrame, landing_dir: str, **options) -> DataFrame:
    """The pages of ``fetch_projects``, for callers that need no list of failures."""
    return fetch_projects(servers, worklist, landing_dir, **options).pages
