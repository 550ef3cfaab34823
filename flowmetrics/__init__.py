"""flowmetrics: delivery-hygiene metrics for issue-tracker data, built on Spark.

The package loads issues and change logs that a sync job landed from many
tracker servers, keeps a partitioned issue snapshot and change log current,
and computes per-customer hygiene metrics (work in progress, rework, long
running and stale issues, lead time) plus the report views built on them.

Every operator is a plain ``DataFrame -> DataFrame`` function; I/O lives in
``flowmetrics.sources`` and ``flowmetrics.plans``.
"""

__version__ = "0.1.0"

DEFAULT_AS_OF = "2024-07-01 12:00:00"
