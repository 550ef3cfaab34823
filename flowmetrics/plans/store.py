"""The stored tables under one folder, kept as a series of loads.

``issues``, ``changes``, ``metrics``, ``rejects`` and ``orphans`` (changes whose
issues are gone) each consist of

* ``rows/load=<n>``: the rows that load ``n`` wrote, with those that break the
  table's rules in a partition of their own, ``rejected=true``,
* ``projects/load=<n>``: the projects that load ``n`` replaced, and
* ``finished``: one row per finished load, written last.

A row counts if its load is the latest finished one that replaced its
project.  A load can also replace the whole table; earlier loads are then
no longer read.  So a load becomes visible all at once, a stopped one is
never seen and the next run takes over its number, and a project is emptied
by a load that names it but brings no rows.  One writer at a time.

All loads are read by one scan, however many there are.  After ``most_loads``
replacements the table is written anew as one load.  Nothing is deleted:
whoever runs the store removes folders of loads below ``first_live_load`` when
the disk is needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.operators.fetches import PROJECT
from flowmetrics.schemas import CHANGES, ISSUES, METRICS, PROJECTS

QUARANTINE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("history_index", T.IntegerType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])
FINISHED = T.StructType([
    T.StructField("load", T.IntegerType()),
    T.StructField("whole_table", T.BooleanType()),
])

# Columns that say where a landed row came from and what is wrong with it.
FAULTS = ["history_index", "item_index", "reasons"]
MOST_LOADS = 50

SCHEMAS = {"issues": ISSUES, "changes": CHANGES, "metrics": METRICS, "rejects": QUARANTINE, "orphans": CHANGES}


def _with_rejected(fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*fields, T.StructField("rejected", T.BooleanType())])


class TrackerStore:
    """The stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, most_loads: int = MOST_LOADS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_loads = most_loads

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _finished(self, name: str) -> list[tuple[int, bool]]:
        """(load, whole table) of each finished load, oldest first; one row per run of a job."""
        try:
            done = self.spark.read.schema(FINISHED).parquet(f"{self.path(name)}/finished").collect()
        except AnalysisException:  # no load has got this far yet
            return []
        return sorted((r.load, r.whole_table) for r in done)

    def exists(self, name: str) -> bool:
        return bool(self._finished(name))

    def first_live_load(self, name: str) -> int:
        """The latest load that replaced the whole table; older ones are not read any more."""
        return max(load for load, whole in self._finished(name) if whole)

    def _replacements(self, name: str) -> int:
        return sum(load > self.first_live_load(name) for load, _ in self._finished(name))

    def _read_loads(self, name: str, part: str, schema: T.StructType, loads: list[int]) -> DataFrame:
        folder = f"{self.path(name)}/{part}"
        return (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.IntegerType())]))
                .option("basePath", folder).parquet(*(f"{folder}/load={n}" for n in loads)))

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        schema = SCHEMAS[name]
        base = self.first_live_load(name)
        later = [n for n, _ in self._finished(name) if n > base]
        rows = self._read_loads(name, "rows", _with_rejected(schema.fields), [base, *later]).where("NOT rejected")
        if later:
            latest = (self._read_loads(name, "projects", PROJECTS, later)
                      .groupBy(*PROJECT).agg(F.max("load").alias("latest_load")))
            rows = rows.join(latest, PROJECT, "left").where(
                F.col("load") == F.coalesce("latest_load", F.lit(base)))
        return rows.select(*schema.fieldNames())

    def rejected(self, name: str) -> DataFrame:
        """The rows that the last load of issues or changes rejected, with their ``reasons``."""
        last = self._finished(name)[-1][0]
        faults = [f for f in QUARANTINE.fields if f.name in FAULTS]
        return self._read_loads(name, "rows", _with_rejected(SCHEMAS[name].fields + faults), [last]).where("rejected")

    def _load(self, name: str, rows: DataFrame, replaced: DataFrame | None) -> None:
        """Write one load of the whole table, or of the ``replaced`` projects."""
        number = max((n for n, _ in self._finished(name)), default=-1) + 1
        faults = [c for c in FAULTS if c in rows.columns and c not in SCHEMAS[name].fieldNames()]
        rejected = F.coalesce(F.size("reasons") > 0, F.lit(False)) if "reasons" in faults else F.lit(False)
        (rows.select(*SCHEMAS[name].fieldNames(), *faults, rejected.alias("rejected"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected")
         .parquet(f"{self.path(name)}/rows/load={number}"))
        if replaced is not None:
            (replaced.select(*PROJECT).distinct().write.mode("overwrite")
             .parquet(f"{self.path(name)}/projects/load={number}"))
        (self.spark.range(1).select(F.lit(number).alias("load"), F.lit(replaced is None).alias("whole_table"))
         .coalesce(1).write.mode("append").parquet(f"{self.path(name)}/finished"))

    def compact(self, name: str) -> None:
        """Write the current rows as one load, so that reads no longer touch replaced ones."""
        self.overwrite(name, self.read(name))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace a whole table with ``rows``, which may derive from the table itself."""
        self._load(name, rows, None)

    def create(self, issues: DataFrame | None = None, changes: DataFrame | None = None,
               tables: tuple[str, ...] = tuple(SCHEMAS)) -> None:
        """Create the missing ``tables``, empty or from an existing snapshot.

        A table whose first write was stopped is still missing.
        """
        seeds = {"issues": issues, "changes": changes}
        for name in tables:
            if not self.exists(name):
                seed = seeds.get(name)
                self.overwrite(name, self._no_rows(name) if seed is None else seed)

    def reset(self) -> None:
        """Make all tables anew, empty, whatever they held before."""
        for name in SCHEMAS:
            self.overwrite(name, self._no_rows(name))

    def _no_rows(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[name])

    def replace_projects(self, name: str, fresh: DataFrame, loaded: DataFrame,
                         seed: DataFrame | None = None) -> None:
        """Replace the rows of every ``loaded`` project by ``fresh`` ones.

        Fresh rows that have ``reasons`` are kept apart as rejected.  A loaded
        project without fresh rows ends empty; other projects keep their rows.
        A table that does not exist yet starts from ``seed``, of which only the
        projects that stay are copied.
        """
        if self.exists(name):
            if self._replacements(name) >= self.most_loads:
                self.compact(name)
            self._load(name, fresh, loaded)
        elif seed is None:
            self.overwrite(name, fresh)
        else:
            kept = seed.join(loaded.select(*PROJECT), PROJECT, "left_anti")
            self.overwrite(name, kept.unionByName(fresh, allowMissingColumns=True))
