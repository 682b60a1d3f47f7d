"""Reports over the sample registry that need no chemistry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdex.operators.store import month_calendar


def duplicate_structures(registry: DataFrame) -> DataFrame:
    """Structure texts (exact) held by two or more distinct sample IDs."""
    return (registry.where(F.col("smiles_iso").isNotNull())
            .groupBy("smiles_iso")
            .agg(F.count_distinct("sample_id").alias("samples"), F.count(F.lit(1)).alias("rows"),
                 F.min("sample_id").alias("first_sample"), F.max("sample_id").alias("last_sample"))
            .where(F.col("samples") >= 2))


def conflicting_ids(registry: DataFrame) -> DataFrame:
    """Sample IDs registered with two or more different structures."""
    return (registry.groupBy("sample_id")
            .agg(F.count_distinct("smiles_iso").alias("structures"), F.min("smiles_iso").alias("chosen"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("structures") >= 2))


def growth_monthly(registry: DataFrame) -> DataFrame:
    """New sample IDs per month of first registration (UTC), with running total."""
    first = (registry.groupBy("sample_id")
             .agg(F.min("registered").alias("first"),
                  F.max(F.col("smiles_iso").isNotNull().cast("int")).alias("has"))
             .where(F.col("first").isNotNull())
             .select(F.trunc(F.col("first"), "month").alias("month"), "has"))
    per_month = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_samples"),
                                           F.sum("has").cast("long").alias("with_structure"))
    filled = (month_calendar(per_month).join(per_month, "month", "left")
              .select("month", F.coalesce("new_samples", F.lit(0)).alias("new_samples"),
                      F.coalesce("with_structure", F.lit(0)).cast("long").alias("with_structure")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative", F.sum("new_samples").over(running).cast("long"))


def approx_distinct(registry: DataFrame, rsd: float = 0.004) -> DataFrame:
    """One-pass HyperLogLog++ estimates of distinct structures and sample IDs.

    rsd 0.004 keeps two standard deviations under 1%, well inside a 2% error
    budget, with a sketch of about 2^16 registers per column: memory does not
    grow with the data, and repeats or one very frequent value cannot bias a
    distinct-count sketch.
    """
    return registry.agg(
        F.approx_count_distinct("smiles_iso", rsd).cast("double").alias("distinct_structures"),
        F.approx_count_distinct("sample_id", rsd).cast("double").alias("distinct_samples"),
        F.count(F.lit(1)).alias("rows"))


REGISTRY_DUPLICATE_STRUCTURES_SQL = """
SELECT smiles_iso, count(DISTINCT sample_id) AS samples, count(*) AS rows,
       min(sample_id) AS first_sample, max(sample_id) AS last_sample
FROM sample_registry WHERE smiles_iso IS NOT NULL GROUP BY smiles_iso HAVING count(DISTINCT sample_id) >= 2
"""

REGISTRY_CONFLICTING_IDS_SQL = """
SELECT sample_id, count(DISTINCT smiles_iso) AS structures, min(smiles_iso) AS chosen, count(*) AS rows
FROM sample_registry GROUP BY sample_id HAVING count(DISTINCT smiles_iso) >= 2
"""

REGISTRY_GROWTH_MONTHLY_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', min(registered)) AS DATE) AS month,
                  max(CASE WHEN smiles_iso IS NOT NULL THEN 1 ELSE 0 END) AS has
           FROM sample_registry GROUP BY sample_id HAVING min(registered) IS NOT NULL),
     m AS (SELECT month, count(*) AS new_samples, CAST(sum(has) AS BIGINT) AS with_structure FROM f GROUP BY month),
     cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT cal.month, coalesce(new_samples, 0) AS new_samples, coalesce(with_structure, 0) AS with_structure,
       CAST(sum(coalesce(new_samples, 0)) OVER (ORDER BY cal.month) AS BIGINT) AS cumulative
FROM cal LEFT JOIN m ON cal.month = m.month
"""
