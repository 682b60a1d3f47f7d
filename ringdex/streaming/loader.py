"""Continuous loading of fragment part files as they land in a folder.

The file stream records every file it has handed to a micro-batch in its
checkpoint, so each part file is loaded once even across restarts. A file is
read whole (`wholetext`) so its lines keep their numbers for the quarantine
of rejected lines; part files are bounded by the writer's partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdex.operators import loader


def part_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """(batch_file, line_no, line) for each line of each new file in `folder`."""
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("maxFilesPerTrigger", files_per_batch).load(folder))
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    body = F.col("value")
    # A trailing line feed ends the last line; it does not start another one.
    body = F.when(body.endswith("\n"), body.substr(F.lit(1), F.length(body) - 1)).otherwise(body)
    return (files.select(name.alias("batch_file"), F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
            .select("batch_file", (F.col("i") + 1).cast("long").alias("line_no"), "line"))


def load_stream(lines: DataFrame, table_path: str, rejects_path: str, checkpoint: str, source: str) -> None:
    """Append accepted rows of every new part file to the load table; quarantine rejects.

    `created` is the micro-batch's commit time, one value for all rows of a
    file. A replayed micro-batch (after a failure between write and commit)
    first removes its own earlier output, found by its batch id, so the table
    holds each file once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        created = F.current_timestamp()
        rows = loader.load_rows(batch, source, created).withColumn("_batch", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(table_path))
        (loader.rejected_lines(batch).withColumn("_batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(rejects_path))
        batch.unpersist()

    q = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
