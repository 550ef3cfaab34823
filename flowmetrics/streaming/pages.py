"""Structured Streaming loader for landed search pages.

Pages arrive as Parquet files in any order and in any batches.  Only the
newest fetch seen of a worklist project counts, and it replaces the
project's stored rows once all its pages have arrived: the one at offset 0
and one at every further multiple of the page size below the total.  Pages of
older fetches are ignored, whenever they arrive.

Between batches the loader keeps the newest fetch of each project and the
pages of those that are still incomplete.  Batch ``n`` derives this state from
that of batch ``n - 1`` and writes it last, so a batch that is stopped and
replayed gives the same result.  The cost of a batch follows from the pages it
brings and those still waiting, not from all pages ever landed.

``load_waiting`` loads the fetches that are still incomplete.  Call it when no
more pages will come: the tables then equal those of a batch load over the same
pages.  If pages do come later, the stream goes on as if it hadn't been called.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.fetches import FETCH, PROJECT, complete_fetches, latest_copies
from flowmetrics.operators.flatten import TAGS
from flowmetrics.plans.landing import (
    landed_change_rows,
    landed_issue_rows,
)
from flowmetrics.plans.store import TrackerStore
from flowmetrics.schemas import PAGES

NEWEST = "server_id bigint, project string, fetched_at timestamp_ntz, complete boolean"


class PageStreamLoader:
    """Apply a stream of landed pages to the stored tables."""

    def __init__(self, spark: SparkSession, worklist: DataFrame, store: TrackerStore,
                 work_dir: str, tables: tuple[str, ...] = ("issues", "changes")):
        self.spark = spark
        self.worklist = worklist.select(*PROJECT)
        self.store = store
        self.work_dir = work_dir.rstrip("/")
        self.tables = tables

    def _state(self, batch_id: int, part: str) -> str:
        return f"{self.work_dir}/state/{batch_id:09d}/{part}"

    def _landed(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*PAGES.fieldNames()).join(self.worklist, PROJECT, "left_semi")
        arrived = self._landed(arrived, f"{self.work_dir}/batches/{batch_id:09d}/pages")
        seen = arrived.select(*FETCH, F.lit(False).alias("complete"))
        if batch_id:
            seen = seen.unionByName(self.spark.read.schema(NEWEST).parquet(
                self._state(batch_id - 1, "newest")))
            arrived = arrived.unionByName(self.spark.read.schema(PAGES).parquet(
                self._state(batch_id - 1, "waiting")))
        newest = seen.groupBy(*PROJECT).agg(
            F.max(F.struct("fetched_at", "complete")).alias("fetch")).select(*PROJECT, "fetch.*")
        # Pages of a fetch that is loaded already are copies.
        waiting = arrived.join(newest.where("NOT complete"), FETCH, "left_semi")
        loaded = self._landed(complete_fetches(waiting),
                              f"{self.work_dir}/batches/{batch_id:09d}/loaded")
        if not loaded.isEmpty():
            self._replace(waiting.join(loaded, FETCH, "left_semi"), loaded,
                          f"{self.work_dir}/batches/{batch_id:09d}")
        self._landed(waiting.join(loaded, FETCH, "left_anti"), self._state(batch_id, "waiting"))
        newest = newest.join(loaded.withColumn("now", F.lit(True)), FETCH, "left").select(
            *FETCH, (F.col("complete") | F.col("now").isNotNull()).alias("complete"))
        self._landed(newest, self._state(batch_id, "newest"))
        (self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(f"{self.work_dir}/finished"))

    def last_batch_id(self) -> int | None:
        """The last finished batch, also of earlier runs on the same folder."""
        try:
            done = self.spark.read.schema("batch_id long").parquet(f"{self.work_dir}/finished")
        except AnalysisException:  # no batch yet
            return None
        return done.agg(F.max("batch_id")).first()[0]

    def load_waiting(self, last_batch_id: int) -> None:
        """Load the newest fetches that are incomplete after batch ``last_batch_id``."""
        pages = self.spark.read.schema(PAGES).parquet(self._state(last_batch_id, "waiting"))
        loaded = pages.select(*FETCH).distinct()
        self._replace(pages, loaded, f"{self.work_dir}/waiting/{last_batch_id:09d}")

    def _replace(self, pages: DataFrame, loaded: DataFrame, step: str) -> None:
        copies = self._landed(latest_copies(pages).select(*TAGS, "issue"), f"{step}/copies")
        for name, flatten in (("issues", landed_issue_rows), ("changes", landed_change_rows)):
            if name in self.tables:
                self.store.replace_projects(name, flatten(copies), loaded)

    def start(self, pages_path: str, max_files_per_trigger: int | None = None,
              available_now: bool = True, file_name_glob: str | None = None):
        """Start the stream over the Parquet files in folder ``pages_path``
        (only files whose name matches ``file_name_glob``, when given)."""
        reader = self.spark.readStream.schema(PAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if file_name_glob:
            reader = reader.option("pathGlobFilter", file_name_glob)
        stream = reader.parquet(pages_path)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.work_dir}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def run_to_end(loader: PageStreamLoader, pages_path: str,
               max_files_per_trigger: int | None = None,
               file_name_glob: str | None = None, last_pages: bool = False) -> None:
    """Process every page available now, then stop.

    ``last_pages`` says that no more will come, so that fetches which miss a
    page are loaded too.
    """
    query = loader.start(pages_path, max_files_per_trigger, available_now=True,
                         file_name_glob=file_name_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if last_pages:
        last = loader.last_batch_id()
        if last is not None:
            loader.load_waiting(last)
