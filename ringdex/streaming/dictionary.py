"""A lasting dictionary of fragment keys, extended as new part files arrive.

A key that has a text when the table starts keeps it for good. Any other key shows
the smallest text its lines have brought so far, whatever the order of the files.
Each key's row carries its counts, so that a merge reads the new lines and the
touched buckets only. The write of a micro-batch is published under the batch's
name, by which a batch that runs again after a stop is recognised and not recounted.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringdex.functions import lines as L
from ringdex.operators.store import canonical_text
from ringdex.session import materialize
from ringdex.sources.versions import count_parts, is_finished, read_parts, replace_parts
from ringdex.streaming.changes import _run, all_buckets, bucket_of

DICTIONARY_SCHEMA = (StructType().add("fragment_h4", "string").add("fragment_smiles", "string").add("fixed", "boolean")
                     .add("known", "boolean").add("new_rows", "long").add("text_rows", "long").add("same_rows", "long")
                     .add("bucket", "integer"))


def create_dictionary(store: DataFrame, table_path: str) -> None:
    """Start with the keys of a load table and the text that each has there."""
    texts = materialize(canonical_text(store))
    parts = all_buckets(store.sparkSession, texts.count())
    none = F.lit(0).cast("long")
    rows = texts.select("fragment_h4", "fragment_smiles", F.col("fragment_smiles").isNotNull().alias("fixed"),
                        F.lit(True).alias("known"), none.alias("new_rows"), none.alias("text_rows"), none.alias("same_rows"),
                        bucket_of("fragment_h4", parts.count()).alias("bucket"))
    replace_parts(rows, parts, "bucket", table_path, first=True)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int = 64) -> DataFrame:
    """The lines of every new part file in `folder`, as `line`; only line feeds end a line."""
    return (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(folder)
            .select(F.col("value").alias("line")))


def merge_lines(lines: DataFrame, table_path: str, name: str) -> None:
    """Merge the keys of one batch of part-file lines, once for each `name`."""
    spark = lines.sparkSession
    if is_finished(spark, DICTIONARY_SCHEMA, "bucket", table_path, name):
        return
    buckets = count_parts(spark, DICTIONARY_SCHEMA, "bucket", table_path)
    fields = lines.select(L.fields(F.col("line")).alias("f")).where(L.is_accepted(F.col("f")))
    counts = materialize(fields.select(*L.row_columns(F.col("f"))).where("fragment_h4 IS NOT NULL")
                         .groupBy("fragment_h4", F.col("fragment_smiles").alias("text")).agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("bucket", bucket_of("fragment_h4", buckets)))
    if counts.isEmpty():
        return
    held = read_parts(spark, DICTIONARY_SCHEMA, "bucket", table_path, counts)
    has_text = F.col("text").isNotNull()
    sent = (counts.join(held.select("fragment_h4", "fragment_smiles"), "fragment_h4", "left").groupBy("fragment_h4")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(has_text, F.col("n"))).alias("texts"),
                 F.sum(F.when(F.col("text") == F.col("fragment_smiles"), F.col("n"))).alias("same"),
                 F.min(F.when(has_text, F.struct("text", "n"))).alias("least")))

    def plus(old: str, new: str):
        return F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))

    shown = F.when(F.col("fixed"), F.col("fragment_smiles")).otherwise(F.least("fragment_smiles", "least.text"))
    merged = held.drop("bucket").join(sent, "fragment_h4", "full").select(
        "fragment_h4", shown.alias("fragment_smiles"), F.coalesce("fixed", F.lit(False)).alias("fixed"),
        F.coalesce("known", F.lit(False)).alias("known"), plus("new_rows", "rows").alias("new_rows"),
        plus("text_rows", "texts").alias("text_rows"),
        F.when(shown == F.col("fragment_smiles"), plus("same_rows", "same")).otherwise(F.coalesce("least.n", F.lit(0))).alias("same_rows"),
        bucket_of("fragment_h4", buckets).alias("bucket"))
    replace_parts(merged, counts, "bucket", table_path, name=name)


def extend_dictionary(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge the part files that have arrived since the last call."""
    stream_name = f"lines-{zlib.crc32(checkpoint.encode()):08x}"  # another stream's batches have other names
    _run(stream.writeStream.foreachBatch(lambda batch, n: merge_lines(batch, table_path, f"{stream_name}-{n:08}"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_dictionary(spark: SparkSession, table_path: str) -> DataFrame:
    """Each key with its text, whether the table started with it, its new lines, and those of them with another text."""
    return read_parts(spark, DICTIONARY_SCHEMA, "bucket", table_path).select(
        "fragment_h4", "fragment_smiles", "known", "new_rows", (F.col("text_rows") - F.col("same_rows")).alias("other_texts"))


FRAGMENT_DICTIONARY_UPKEEP_SQL = """
WITH kept AS (SELECT CASE WHEN line LIKE '%' || chr(13) THEN left(line, length(line) - 1) ELSE line END AS l FROM fragment_lines),
  f AS (SELECT string_split(regexp_replace(l, '\\t+$', ''), chr(9)) AS f FROM kept),
  new AS (SELECT f[7] AS k, nullif(f[8], '') AS t FROM f WHERE len(f) >= 8 AND f[1] <> 'STRUC_ID' AND f[7] <> ''),
  old AS (SELECT fragment_h4 AS k, min(nullif(fragment_smiles, '')) AS t FROM fragment_store WHERE fragment_h4 <> '' GROUP BY 1),
  shown AS (SELECT k, coalesce(max(o.t), min(n.t)) AS t, max(o.k) IS NOT NULL AS known, count(n.one) AS new_rows
            FROM (SELECT k, t, 1 AS one FROM new) n FULL JOIN old o USING (k) GROUP BY k)
SELECT k AS fragment_h4, t AS fragment_smiles, known, new_rows,
       (SELECT count(*) FROM new WHERE new.k = shown.k AND new.t <> shown.t) AS other_texts
FROM shown
"""
