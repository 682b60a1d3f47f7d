"""A kept history table: every version of every sample's structure, maintained as changes arrive.

The table holds one row per change, deletions included, and one for the registry's
own structure. A batch that brings a sample new changes closes its open version,
numbers the sample's versions anew (late changes move the later ones up) and
leaves all other samples as they are. Changes the table already holds are
dropped first, so redelivery, replay and order of arrival do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringdex.operators.changes import distinct_changes, first_versions, ordered_steps, valid_changes
from ringdex.session import materialize
from ringdex.sources.versions import count_parts, read_parts, replace_parts
from ringdex.streaming.changes import _run, all_buckets, bucket_of

HISTORY_SCHEMA = (StructType().add("sample_id", "string").add("version", "integer").add("smiles_iso", "string")
                  .add("valid_from", "timestamp").add("valid_to", "timestamp").add("change_id", "long")
                  .add("op", "string").add("bucket", "integer"))


def create_history(registry: DataFrame, table_path: str) -> None:
    """Start the table with version 0 of every registry sample."""
    rows = materialize(first_versions(registry))
    parts = all_buckets(registry.sparkSession, rows.count())
    rows = rows.select("*", F.lit(None).cast("timestamp").alias("valid_to"), F.lit(None).cast("long").alias("change_id"),
                       F.lit(None).cast("string").alias("op"), bucket_of("sample_id", parts.count()).alias("bucket"))
    replace_parts(rows.select(*HISTORY_SCHEMA.names), parts, "bucket", table_path, first=True)


def merge_history(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of changes; only the buckets of samples with new changes are read and written."""
    spark = batch.sparkSession
    buckets = count_parts(spark, HISTORY_SCHEMA, "bucket", table_path)
    columns = ["change_id", "sample_id", "op", "smiles_iso", "changed_at", "bucket"]
    sent = materialize(distinct_changes(valid_changes(batch)).withColumn("bucket", bucket_of("sample_id", buckets)).select(*columns))
    held = read_parts(spark, HISTORY_SCHEMA, "bucket", table_path, sent)
    new = materialize(sent.join(held.where("op IS NOT NULL").select("change_id"), "change_id", "left_anti"))
    if new.isEmpty():
        return
    touched, samples = new.select("bucket").distinct(), new.select("sample_id").distinct()
    held = read_parts(spark, HISTORY_SCHEMA, "bucket", table_path, touched)
    others, own = held.join(samples, "sample_id", "left_anti"), held.join(samples, "sample_id", "left_semi")
    known = own.where("op IS NOT NULL").withColumnRenamed("valid_from", "changed_at").select(*columns)
    steps = materialize(ordered_steps(known.unionByName(new)))
    versions = steps.select("sample_id", F.col("version").cast("int").alias("version"), "smiles_iso", F.col("changed_at").alias("valid_from"),
                            "valid_to", "change_id", "op", bucket_of("sample_id", buckets).alias("bucket"))
    first = steps.groupBy("sample_id").agg(F.min("changed_at").alias("valid_to"))
    base = own.where("op IS NULL").drop("valid_to").join(first, "sample_id").select(*HISTORY_SCHEMA.names)
    replace_parts(others.unionByName(base).unionByName(versions), touched, "bucket", table_path)


def history_stream(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge the changes that have arrived since the last call."""
    _run(stream.writeStream.foreachBatch(lambda batch, n: merge_history(batch, table_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per version, with the time it held; a deletion only ends the version before it."""
    return (read_parts(spark, HISTORY_SCHEMA, "bucket", table_path).where("op IS NULL OR op != 'DELETE'")
            .select("sample_id", "version", "smiles_iso", "valid_from", "valid_to", "change_id"))
