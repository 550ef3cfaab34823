"""Write the metric store to the relational table a report server reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.schemas import METRICS


def write_metrics_jdbc(metrics: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None) -> None:
    """Replace the rows of ``table`` with this run's metrics, all at once.

    The tasks write to ``<table>_staging``.  When all of them are done, the
    database itself replaces the rows in one transaction.  Until then, and if
    the run stops on the way, reports see the old rows.  The table keeps its
    definition (types, widths, grants); a missing one is created.  Pass a stored
    metric table: each of its partitions takes one database connection.
    """
    spark, staging, columns = metrics.sparkSession, f"{table}_staging", METRICS.fieldNames()
    rows = metrics.select(*columns)
    rows.limit(0).write.mode("append").jdbc(url, table, properties=properties or {})
    rows.write.mode("overwrite").option("truncate", "true").jdbc(url, staging, properties=properties or {})
    # Both tables name their columns as Spark quotes them for this database.
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    names = ", ".join(dialect.quoteIdentifier(c) for c in columns)
    _in_one_transaction(spark, dialect, url, table, properties or {}, [
        f"DELETE FROM {table}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"])


def _in_one_transaction(spark: SparkSession, dialect, url: str, table: str, properties: dict[str, str],
                        statements: list[str]) -> None:
    jvm = spark._jvm
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(url, table, jvm.PythonUtils.toScalaMap(properties))
    connection = dialect.createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def read_metrics_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None
                      ) -> DataFrame:
    """Unfiltered read of the relational metric table."""
    return spark.read.jdbc(url, table, properties=properties or {})
