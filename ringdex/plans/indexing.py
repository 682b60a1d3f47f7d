"""Indexing runs: structures to annotated rows and to the fragment table.

The input is a structure table (STRUCTURE, STRUC_ID). Work is done once per
distinct structure text: texts are deduplicated (partial aggregation before
the shuffle collapses a structure carried by millions of IDs), spread over
tasks by row count, parsed, standardized, hashed and fragmented inside their
rows, then joined back to every ID row, so repeated IDs and repeated texts
keep their rows. The join back is an equi-join on the text; AQE splits a
text that is hot on the ID side.

Outcome per ID row (status):
  ok              keys and at least one fragment
  no_fragments    keys, no fragment (one row with null fragment columns)
  unstandardized  standardizing failed; H1..H4 are the raw keys, fragments still made
  too_complex     kept for reports made before every structure could be fragmented; no longer given
  invalid         the text does not parse; one ID-only row
  missing         no text (e.g. a requested ID without a structure); one ID-only row
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.operators import structures as st
from ringdex.operators.fragments import IN_ROW, enumerate_fragments, with_fragments
from ringdex.operators.graph import spread
from ringdex.operators.structures import molfile_graph, smiles_graph
from ringdex.session import materialize
from ringdex.sources.files import write_tsv

HASHES = ["H1", "H2", "H3", "H4", "H5"]
STATUSES = ["ok", "no_fragments", "unstandardized", "too_complex", "invalid", "missing"]


def parsed_texts(structures: DataFrame, kind: str = "smiles") -> DataFrame:
    """Distinct non-null texts as `_text`, spread over tasks and parsed into graphs."""
    texts = spread(structures.where(F.col("STRUCTURE").isNotNull())
                   .select(F.col("STRUCTURE").alias("_text")).distinct())
    return smiles_graph(texts, "_text") if kind == "smiles" else molfile_graph(texts, "_text")


def annotate_texts(structures: DataFrame, kind: str = "smiles", allow_benzene: bool = False,
                   in_row: int = IN_ROW) -> tuple[DataFrame, DataFrame]:
    """Per distinct valid text: keys and base status; and one row per (text, fragment)."""
    keyed = materialize(with_fragments(parsed_texts(structures, kind).where("parsed"), allow_benzene, in_row))
    base = F.when(F.col("std_ok"), "ok").otherwise("unstandardized")
    return keyed.select("_text", *HASHES, base.alias("_base")), enumerate_fragments(keyed, allow_benzene)


def canonical_fragments(frags: DataFrame) -> DataFrame:
    """One text per fragment key across the run: the smallest."""
    return frags.groupBy("fragment_key").agg(F.min("fragment_smiles").alias("fragment_smiles"))


def annotate(structures: DataFrame, kind: str = "smiles", allow_benzene: bool = False,
             in_row: int = IN_ROW) -> DataFrame:
    """One annotated row per input row: STRUC_ID, H1..H5, FRAGMENTS map, status."""
    per_text, frags = annotate_texts(structures, kind, allow_benzene, in_row)
    dictionary = canonical_fragments(frags)
    maps = (frags.select("_text", "fragment_key").distinct()
            .join(dictionary, "fragment_key")
            .groupBy("_text")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("fragment_key", "fragment_smiles")))).alias("FRAGMENTS")))
    texts = per_text.join(maps, "_text", "left")
    rows = structures.join(texts, structures["STRUCTURE"] == texts["_text"], "left")
    status = (F.when(F.col("STRUCTURE").isNull(), "missing")
              .when(F.col("_base").isNull(), "invalid")
              .when(F.col("_base") != "ok", F.col("_base"))
              .when(F.col("FRAGMENTS").isNull(), "no_fragments")
              .otherwise("ok"))
    return rows.select(F.col("STRUC_ID"), *HASHES, "FRAGMENTS", status.alias("status"))


def fragment_table(annotated: DataFrame) -> DataFrame:
    """One row per (structure row, fragment key); structures without fragments keep one row."""
    return annotated.select("STRUC_ID", *HASHES,
                            F.explode_outer("FRAGMENTS").alias("FRAGMENT_H4", "FRAGMENT_SMILES"))


def status_report(annotated: DataFrame) -> DataFrame:
    """Structures per outcome, every outcome listed (0 allowed)."""
    counts = annotated.groupBy("status").agg(F.count(F.lit(1)).alias("structures"))
    spark = annotated.sparkSession
    all_statuses = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, _o int")
    return (all_statuses.join(counts, "status", "left")
            .select("status", F.coalesce("structures", F.lit(0)).alias("structures"), "_o")
            .orderBy("_o").drop("_o"))


def export(annotated: DataFrame, path: str) -> DataFrame:
    """Write the fragment table as TSV part files and report what the run did.

    The report has one row per status with its structure rows, and a row
    'rows_written' with the number of TSV data rows, counted during the write.
    """
    table = fragment_table(annotated)
    written = write_tsv(table, path)
    spark = annotated.sparkSession
    report = status_report(annotated).select(F.col("status").alias("metric"), F.col("structures").alias("value"))
    extra = spark.createDataFrame([("rows_written", int(written.get("rows", 0)))], "metric string, value bigint")
    return report.unionByName(extra)


def raw_hashes(structures: DataFrame, kind: str = "smiles") -> DataFrame:
    """H5 per input row: the structure exactly as given, before standardization."""
    raw = st.raw_hashes(parsed_texts(structures, kind).where("parsed"))
    return (structures.join(raw, structures["STRUCTURE"] == raw["_text"], "left")
            .select("STRUC_ID", "STRUCTURE", "H5"))


def standardization_report(structures: DataFrame, kind: str = "smiles") -> DataFrame:
    """Per distinct text: what standardization did (parent component, neutralized charges)."""
    # Invalid texts come without atoms, so they only lose their counts.
    graphs = parsed_texts(structures, kind)
    counts = ("components", "heavy_atoms", "parent_heavy_atoms", "charge", "parent_charge")
    return st.standardize(graphs).select(
        F.col("_text").alias("STRUCTURE"),
        F.when(~F.col("parsed"), "invalid").when(F.col("std_ok"), "standardized").otherwise("unstandardized").alias("status"),
        *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in counts])


def text_keys(structures: DataFrame, kind: str = "smiles") -> DataFrame:
    """H1..H4 of the standardized structure and H5 of the structure as given, per distinct valid STRUCTURE."""
    return st.layered_hashes(parsed_texts(structures, kind).where("parsed")).select(F.col("_text").alias("STRUCTURE"), *HASHES)


def structure_keys(structures: DataFrame, kind: str = "smiles") -> DataFrame:
    """The five keys of every input row; null where the structure is missing or invalid."""
    return structures.join(text_keys(structures, kind), "STRUCTURE", "left").select("STRUC_ID", "STRUCTURE", *HASHES)


def fragments_by_text(structures: DataFrame, kind: str = "smiles", allow_benzene: bool = False) -> DataFrame:
    """Every fragment of every distinct text, with the parent's atoms, as written, and ring systems that it holds."""
    found = materialize(with_fragments(parsed_texts(structures, kind).where("parsed"), allow_benzene, keyed=False))
    return enumerate_fragments(found, allow_benzene).withColumnRenamed("_text", "STRUCTURE")


def parent_atoms(fragments: DataFrame) -> DataFrame:
    """One row per structure, fragment key and atom; a scaffold found at several places has the atoms of all."""
    return fragments.select("STRUCTURE", "fragment_key", F.explode("parent_atoms").alias("atom")).distinct()


def scaffold_extensions(fragments: DataFrame) -> DataFrame:
    """Which fragment key extends which by one ring system: smaller, larger, ring_systems, structures.

    Each fragment looks up the sets that lack one of its systems, so the work
    follows the number of fragments and never pairs them all.
    """
    sets = fragments.select("STRUCTURE", "systems", "fragment_key")
    without = (sets.where(F.size("systems") > 1)
               .select("STRUCTURE", F.col("fragment_key").alias("larger"), F.size("systems").alias("ring_systems"),
                       F.explode(F.expr("transform(systems, s -> array_remove(systems, s))")).alias("systems")))
    pairs = (without.join(sets.withColumnRenamed("fragment_key", "smaller"), ["STRUCTURE", "systems"])
             .select("STRUCTURE", "smaller", "larger", "ring_systems").distinct())
    return pairs.groupBy("smaller", "larger", "ring_systems").agg(F.count(F.lit(1)).alias("structures"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in order of all columns that can be sorted: a repeatable sample for a quick look.

    Planned as a per-partition top-n merged once, so it reads the table once
    and never sorts it whole.
    """
    sortable = [name for name, kind in df.dtypes if "map<" not in kind]
    return df.orderBy(*sortable).limit(n)
