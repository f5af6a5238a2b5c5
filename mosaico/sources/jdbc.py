"""Relational sources: clinic databases read over JDBC.

``partitioned_extract`` reads a whole table (or query) in parallel key ranges:
one small bounds query, then ``num_partitions`` range scans that Spark runs
side by side. Every row is read exactly once: the ranges tile the key space,
rows outside the measured bounds still fall into the first or last range, and
rows with a NULL key go to the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              props: dict[str, str] | None = None) -> DataFrame:
    """One relation or query result; filters and projections on the returned
    frame are pushed into the database query."""
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("query", text)
    else:
        reader = reader.option("dbtable", text)
    return reader.options(**(props or {})).load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               props: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, read by the database (one row comes back)."""
    q = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    row = jdbc_scan(spark, url, q, props).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def partitioned_extract(spark: SparkSession, url: str, table: str, key: str,
                        num_partitions: int, props: dict[str, str] | None = None,
                        fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the integer ``key``."""
    lo, hi = key_bounds(spark, url, table, key, props)
    options = {"fetchsize": str(fetch_size), **(props or {})}
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, num_partitions), properties=options)


def append_rows_jdbc(df: DataFrame, url: str, table: str, props: dict[str, str] | None = None,
                     batch_size: int = 10_000) -> None:
    """Bulk insert rows into a warehouse table, in batches per task."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(props or {})).mode("append").save())
