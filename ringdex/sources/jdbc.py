"""Database sources and sinks over Spark's JDBC data source.

`read_partitioned` reads a table or a parenthesised subquery in parallel
key ranges (one task per range); joins and filters written into the subquery
run in the database. `read_slices` reads with explicit WHERE clauses, one
task each, for tables without a numeric key. `append` inserts rows in
batches, one transaction per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def connection(url: str, user: str | None = None, password: str | None = None,
               driver: str | None = None, **extra: str) -> dict:
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}
    props.update(extra)
    return {"url": url, "properties": props}


def read_partitioned(spark: SparkSession, conn: dict, table: str, column: str, lower: int, upper: int,
                     partitions: int = 10, fetchsize: int = 1000) -> DataFrame:
    """Read `table` split into `partitions` ranges of `column` between lower and upper.

    Bounds only shape the ranges; rows outside them land in the first or last
    range, none are dropped. JDBC `query` cannot be combined with a partition
    column, so pass a subquery as `"(SELECT ...) t"`.
    """
    props = dict(conn["properties"], fetchsize=str(fetchsize))
    return spark.read.jdbc(conn["url"], table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def read_slices(spark: SparkSession, conn: dict, table: str, predicates: list[str],
                fetchsize: int = 1000) -> DataFrame:
    """Read `table` with one task per WHERE clause; clauses should be disjoint and cover the table."""
    props = dict(conn["properties"], fetchsize=str(fetchsize))
    return spark.read.jdbc(conn["url"], table, predicates=predicates, properties=props)


def append(df: DataFrame, conn: dict, table: str, batchsize: int = 1000) -> None:
    """Insert all rows of `df` into `table`, `batchsize` rows per statement batch."""
    props = dict(conn["properties"], batchsize=str(batchsize))
    df.write.jdbc(conn["url"], table, mode="append", properties=props)
