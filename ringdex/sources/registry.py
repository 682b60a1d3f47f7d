"""The sample registry as a structure source, and ID-list lookups against it.

A structure table has two string columns, STRUCTURE (SMILES or molfile text)
and STRUC_ID. IDs are compared exactly as written: request files are not
trimmed or upper-cased, so an ID with a trailing blank or carriage return is
a different ID, and such lines are reported rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 10


def structures(registry: DataFrame) -> DataFrame:
    """Samples that have a structure, as (STRUCTURE, STRUC_ID); repeats kept."""
    return (registry.where(F.col("smiles_iso").isNotNull())
            .select(F.col("smiles_iso").alias("STRUCTURE"), F.col("sample_id").alias("STRUC_ID")))


def chosen_structures(registry: DataFrame) -> DataFrame:
    """sample_id -> the smallest non-null structure, independent of row order."""
    return (registry.where(F.col("smiles_iso").isNotNull())
            .groupBy("sample_id").agg(F.min("smiles_iso").alias("STRUCTURE")))


def lookup(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per request line with the line's structure, null when none.

    The registry is first cut down to the requested IDs (a semi-join against
    the distinct request values), so the per-ID aggregation only sees rows that
    can match; the result is then joined back to every line, repeats and
    misses included.
    """
    wanted = lines.select(F.col("value").alias("sample_id")).distinct()
    found = chosen_structures(registry.join(wanted, "sample_id", "left_semi"))
    return (lines.join(found, lines["value"] == found["sample_id"], "left")
            .select("list_file", "line_no", F.col("value").alias("STRUC_ID"), "STRUCTURE"))


def usable_ids(registry: DataFrame) -> DataFrame:
    """Distinct sample_ids with at least one non-null structure."""
    return registry.where(F.col("smiles_iso").isNotNull()).select("sample_id").distinct()


def misses(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Request lines whose value has no non-null structure in the registry."""
    ids = usable_ids(registry)
    return (lines.join(ids, lines["value"] == ids["sample_id"], "left_anti")
            .select("list_file", "line_no", "value"))


def list_summary(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per request file: lines, distinct values, blank lines, found and missed."""
    ids = usable_ids(registry).withColumn("_found", F.lit(1))
    marked = lines.join(ids, lines["value"] == ids["sample_id"], "left")
    blank = F.regexp_replace("value", "[ \t\r]", "") == ""
    return (marked.groupBy("list_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.sum(blank.cast("long")).alias("blank"),
                 F.coalesce(F.sum("_found"), F.lit(0)).cast("long").alias("found"))
            .withColumn("missed", F.col("lines") - F.col("found")))


def with_slices(registry: DataFrame, slices: int = SLICES) -> DataFrame:
    """Add a stable split key: all rows of one sample_id share a slice.

    The slice is a hash of the ID, so it does not depend on row order, file
    layout or run, and with many IDs each slice gets about 1/slices of them.
    """
    return registry.withColumn("slice", F.pmod(F.xxhash64("sample_id"), F.lit(slices)).cast("int"))


REGISTRY_EXTRACT_SQL = """
SELECT smiles_iso AS STRUCTURE, sample_id AS STRUC_ID FROM sample_registry WHERE smiles_iso IS NOT NULL
"""

ID_LIST_LOOKUP_SQL = """
WITH s AS (SELECT sample_id, min(smiles_iso) AS s FROM sample_registry WHERE smiles_iso IS NOT NULL GROUP BY sample_id)
SELECT l.list_file, l.line_no, l.value AS STRUC_ID, s.s AS STRUCTURE
FROM sample_id_lines l LEFT JOIN s ON l.value = s.sample_id
"""

LOOKUP_MISSES_SQL = """
SELECT list_file, line_no, value FROM sample_id_lines
WHERE value NOT IN (SELECT sample_id FROM sample_registry WHERE smiles_iso IS NOT NULL)
"""

ID_LIST_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT sample_id FROM sample_registry WHERE smiles_iso IS NOT NULL),
     m AS (SELECT l.*, ids.sample_id IS NOT NULL AS found FROM sample_id_lines l LEFT JOIN ids ON l.value = ids.sample_id)
SELECT list_file, count(*) AS lines, count(DISTINCT value) AS distinct_values,
       CAST(sum(CASE WHEN regexp_replace(value, '[ \\t\\r]', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank,
       CAST(sum(CASE WHEN found THEN 1 ELSE 0 END) AS BIGINT) AS found,
       CAST(count(*) - sum(CASE WHEN found THEN 1 ELSE 0 END) AS BIGINT) AS missed
FROM m GROUP BY list_file
"""
