"""A compound register: lasting numbers for the registry's compounds, extended as changes arrive.

A compound is what standardization makes of a structure, known by its key H4, so
its salts and charge forms share a number. The register is a folder of three kept
tables. `samples` holds each sample's current structure. `texts` remembers the
compound of every structure text ever seen, so that no text goes through the
chemistry twice. `compounds` holds the numbers; nothing is ever taken out of it, so
a number outlives its samples and is never given again. Each bucket of keys counts
up in its own series, which needs no counter shared by all tasks.

Numbers are published before the texts that use them. A batch that runs again
after a stop finds the numbers it gave and keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringdex.operators.changes import valid_changes
from ringdex.plans.indexing import text_keys
from ringdex.session import materialize
from ringdex.sources.versions import count_parts, read_parts, replace_parts
from ringdex.streaming.changes import _run, all_buckets, bucket_of, create_registry_table, merge_changes, read_registry_table

TEXT_SCHEMA = StructType().add("smiles_iso", "string").add("compound_id", "long").add("bucket", "integer")
COMPOUND_SCHEMA = StructType().add("h4", "string").add("compound_id", "long").add("bucket", "integer")


def create_register(registry: DataFrame, folder: str) -> None:
    """Start a register in a new folder and number the compounds of all registry rows."""
    spark = registry.sparkSession
    create_registry_table(registry, f"{folder}/samples")
    parts = all_buckets(spark, registry.count())
    for name, schema in (("texts", TEXT_SCHEMA), ("compounds", COMPOUND_SCHEMA)):
        replace_parts(spark.createDataFrame([], schema), parts, "bucket", f"{folder}/{name}", first=True)
    register_structures(registry, folder)


def _number(keys: DataFrame, table_path: str) -> DataFrame:
    """Give every key in `keys` that has no number the next one of its bucket; returns the numbers of those buckets."""
    spark = keys.sparkSession
    buckets = count_parts(spark, COMPOUND_SCHEMA, "bucket", table_path)
    sent = materialize(keys.where("h4 IS NOT NULL").select("h4").distinct().withColumn("bucket", bucket_of("h4", buckets)))
    held = read_parts(spark, COMPOUND_SCHEMA, "bucket", table_path, sent)
    new = materialize(sent.join(held, "h4", "left_anti"))
    if not new.isEmpty():
        touched = read_parts(spark, COMPOUND_SCHEMA, "bucket", table_path, new)
        last = touched.groupBy("bucket").agg(F.max("compound_id").alias("last"))
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("h4"))
        number = F.coalesce("last", F.col("bucket") + 1 - buckets) + place * buckets
        numbered = new.join(last, "bucket", "left").select("h4", number.cast("long").alias("compound_id"), "bucket")
        replace_parts(touched.unionByName(numbered), new, "bucket", table_path)
    return read_parts(spark, COMPOUND_SCHEMA, "bucket", table_path, sent)


def register_structures(structures: DataFrame, folder: str) -> None:
    """Find the compound of each new text in `smiles_iso` and number the compounds never seen before.

    Null texts are passed over. Invalid texts are remembered without a compound.
    """
    spark, table = structures.sparkSession, f"{folder}/texts"
    buckets = count_parts(spark, TEXT_SCHEMA, "bucket", table)
    sent = materialize(structures.where("smiles_iso IS NOT NULL").select("smiles_iso").distinct()
                       .withColumn("bucket", bucket_of("smiles_iso", buckets)))
    new = materialize(sent.join(read_parts(spark, TEXT_SCHEMA, "bucket", table, sent), "smiles_iso", "left_anti"))
    if new.isEmpty():
        return
    keys = text_keys(new.select(F.col("smiles_iso").alias("STRUCTURE"))).select(F.col("STRUCTURE").alias("smiles_iso"), F.col("H4").alias("h4"))
    keyed = materialize(new.join(keys, "smiles_iso", "left"))
    found = keyed.join(_number(keyed, f"{folder}/compounds").drop("bucket"), "h4", "left").select(*TEXT_SCHEMA.names)
    replace_parts(read_parts(spark, TEXT_SCHEMA, "bucket", table, new).unionByName(found), new, "bucket", table)


def merge_samples(batch: DataFrame, folder: str) -> None:
    """Merge one batch of registry changes; every structure it brings is registered, also one that a later change replaced."""
    batch = materialize(valid_changes(batch))
    register_structures(batch.where("op <> 'DELETE'"), folder)
    merge_changes(batch, f"{folder}/samples")


def register_stream(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Merge the changes that have arrived since the last call."""
    _run(stream.writeStream.foreachBatch(lambda batch, n: merge_samples(batch, folder))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_register(spark: SparkSession, folder: str, known: DataFrame) -> DataFrame:
    """One row per present sample: sample_id, smiles_iso, compound_id and novel.

    `known` are registered structures in `smiles_iso`; a compound is novel if none
    of them has it. Samples without a valid structure have neither number nor novelty.
    """
    texts = read_parts(spark, TEXT_SCHEMA, "bucket", f"{folder}/texts").where("compound_id IS NOT NULL").drop("bucket")
    old = texts.join(known.select("smiles_iso"), "smiles_iso", "left_semi").select("compound_id", F.lit(True).alias("_old")).distinct()
    samples = read_registry_table(spark, f"{folder}/samples").select("sample_id", "smiles_iso")
    return (samples.join(texts.join(old, "compound_id", "left"), "smiles_iso", "left")
            .select("sample_id", "smiles_iso", "compound_id", F.when(F.col("compound_id").isNotNull(), F.col("_old").isNull()).alias("novel")))
