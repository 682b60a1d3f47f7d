"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes (spark, tables_dir), where tables_dir holds one parquet
table per name (`sample_registry.parquet`, `fragment_store.parquet`, ...).
Jobs that maintain a table (loads, merges, rewrites) write it under the
session's checkpoint folder (spark.checkpoint.dir) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdex.operators import changes as ch
from ringdex.operators import cover, enrichment, graph, loader, molfiles, registry as reg, sketches, store as st, substituents, substructures
from ringdex.plans import hooks, indexing, runs
from ringdex.session import scratch_path
from ringdex.sources.tables import SCHEMAS
from ringdex.streaming import changes as streams
from ringdex.streaming import compounds
from ringdex.streaming import history as history_streams
from ringdex.streaming import index as index_streams
from ringdex.sources import catalogue as cat
from ringdex.sources import registry as src
from ringdex.sources.tables import read_table

LOAD_SOURCE = "screening"
LOAD_TIME = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
SEARCHED = ["c1ccccc1C(=O)N", "c1ccncc1", "C1CCNCC1", "S(=O)(=O)N", "[N+](=O)[O-]", "OCCO"]
AS_OF_TIME = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a new parquet table under the checkpoint folder and read it back."""
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Sources and lookups

def registry_extract(spark, tables_dir):
    """Registry samples that have a structure, as (STRUCTURE, STRUC_ID)."""
    return src.structures(_t(spark, tables_dir, "sample_registry"))


def catalogue_extract(spark, tables_dir):
    """Catalogue molfiles with their public compound IDs."""
    return cat.structures(_t(spark, tables_dir, "compound_structures"), _t(spark, tables_dir, "id_lookup"))


def catalogue_id_coverage(spark, tables_dir):
    """Compounds without IDs, IDs without structures, compounds with several IDs."""
    return cat.id_coverage(_t(spark, tables_dir, "compound_structures"), _t(spark, tables_dir, "id_lookup"))


def id_list_lookup(spark, tables_dir):
    """Every request line resolved to its registry structure, or null."""
    return src.lookup(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "sample_registry"))


def lookup_misses(spark, tables_dir):
    """Request lines with no usable registry structure."""
    return src.misses(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "sample_registry"))


def id_list_summary(spark, tables_dir):
    """Per request file: lines, distinct IDs, blanks, found and missed."""
    return src.list_summary(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "sample_registry"))


def registry_range_scan(spark, tables_dir):
    """The registry with a stable ten-way split key per sample."""
    return src.with_slices(_t(spark, tables_dir, "sample_registry"))


# Part-file loading

def load_fragment_files(spark, tables_dir):
    """Append part-file lines to a load table; returns the loaded rows.

    Rejected lines and the counts per file and in total are written beside it.
    """
    table = scratch_path(spark, "fragment_load")
    tally = loader.append_lines(_t(spark, tables_dir, "fragment_lines"), table, LOAD_SOURCE, LOAD_TIME, f"{table}-rejects")
    tally.write.mode("append").parquet(f"{table}-tally")
    return spark.read.schema(SCHEMAS["fragment_store"]).parquet(table)


def fragment_line_rejects(spark, tables_dir):
    """Part-file lines the load cannot map to a row."""
    return loader.rejected_lines(_t(spark, tables_dir, "fragment_lines"))


def load_tally(spark, tables_dir):
    """Accepted lines per part file and in total."""
    return loader.load_tally(_t(spark, tables_dir, "fragment_lines"))


def load_reconciliation(spark, tables_dir):
    """Part files against the rows the load table holds for them; the files to load again are listed beside."""
    found = _written(spark, loader.load_reconciliation(_t(spark, tables_dir, "fragment_lines"),
                                                       _t(spark, tables_dir, "fragment_store")), "load_reconciliation")
    loader.files_to_reload(found).write.parquet(scratch_path(spark, "files_to_reload"))
    return found


def export_store_diff(spark, tables_dir):
    """What loading the part files would change in the load table, per structure ID."""
    return loader.export_diff(_t(spark, tables_dir, "fragment_lines"), _t(spark, tables_dir, "fragment_store"))


# Load-table maintenance and reports

def fragment_store_normalize(spark, tables_dir):
    """The load table with exactly-empty text fields turned into null, rewritten."""
    return _written(spark, st.normalize(_t(spark, tables_dir, "fragment_store")), "fragment_store_normalized")


def fragment_store_dedupe(spark, tables_dir):
    """The load table with repeated loads collapsed, rewritten."""
    return _written(spark, st.dedupe(_t(spark, tables_dir, "fragment_store")), "fragment_store_deduped")


def fragment_dictionary(spark, tables_dir):
    return st.dictionary(_t(spark, tables_dir, "fragment_store"))


def fragment_map(spark, tables_dir):
    return st.fragment_map(_t(spark, tables_dir, "fragment_store"))


def fragment_conflicts(spark, tables_dir):
    return st.conflicts(_t(spark, tables_dir, "fragment_store"))


def fragment_frequency(spark, tables_dir):
    return st.frequency(_t(spark, tables_dir, "fragment_store"))


def top_fragments(spark, tables_dir):
    return st.top_fragments(_t(spark, tables_dir, "fragment_store"), 100)


def fragment_first_seen(spark, tables_dir):
    return st.first_seen(_t(spark, tables_dir, "fragment_store"))


def fragment_count_distribution(spark, tables_dir):
    return st.count_distribution(_t(spark, tables_dir, "fragment_store"))


def fragment_cooccurrence(spark, tables_dir):
    return st.cooccurrence(_t(spark, tables_dir, "fragment_store"))


def same_structure_groups(spark, tables_dir):
    return st.same_structure_groups(_t(spark, tables_dir, "fragment_store"))


def salt_form_groups(spark, tables_dir):
    return st.salt_form_groups(_t(spark, tables_dir, "fragment_store"))


def stereo_variant_groups(spark, tables_dir):
    return st.stereo_variant_groups(_t(spark, tables_dir, "fragment_store"))


def hash_layer_rollup(spark, tables_dir):
    return st.hash_layer_rollup(_t(spark, tables_dir, "fragment_store"))


def samples_by_fragment(spark, tables_dir):
    return st.samples_by_fragment(_t(spark, tables_dir, "fragment_store"))


def scaffold_set_groups(spark, tables_dir):
    return st.scaffold_set_groups(_t(spark, tables_dir, "fragment_store"))


def store_batch_report(spark, tables_dir):
    return st.batch_report(_t(spark, tables_dir, "fragment_store"))


def scaffold_cover_subset(spark, tables_dir):
    """Few structures that together carry every ring scaffold of the load table."""
    return cover.scaffold_cover(_t(spark, tables_dir, "fragment_store"))


def scaffold_enrichment(spark, tables_dir):
    """Ring scaffolds that the samples of each request list carry more often than the load table does."""
    return enrichment.scaffold_enrichment(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "fragment_store"))


def id_list_index_coverage(spark, tables_dir):
    return ch.index_coverage(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "fragment_store"))


# Registry reports and the change feed

def registry_duplicate_structures(spark, tables_dir):
    return reg.duplicate_structures(_t(spark, tables_dir, "sample_registry"))


def registry_conflicting_ids(spark, tables_dir):
    return reg.conflicting_ids(_t(spark, tables_dir, "sample_registry"))


def registry_growth_monthly(spark, tables_dir):
    return reg.growth_monthly(_t(spark, tables_dir, "sample_registry"))


def approx_distinct_structures(spark, tables_dir):
    return reg.approx_distinct(_t(spark, tables_dir, "sample_registry"))


def registry_as_of(spark, tables_dir):
    return ch.as_of(_t(spark, tables_dir, "sample_registry"), _t(spark, tables_dir, "registry_changes"), AS_OF_TIME)


def registry_history(spark, tables_dir):
    """Every version of every sample's structure, from a history table that the change stream is merged into."""
    table, ck = scratch_path(spark, "registry_history"), scratch_path(spark, "registry_history_ck")
    history_streams.create_history(_t(spark, tables_dir, "sample_registry"), table)
    history_streams.history_stream(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), table, ck)
    return history_streams.read_history(spark, table)


def late_change_report(spark, tables_dir):
    return ch.late_changes(_t(spark, tables_dir, "registry_changes"))


def stale_index_rows(spark, tables_dir):
    return ch.stale_index_rows(_t(spark, tables_dir, "fragment_store"), _t(spark, tables_dir, "registry_changes"))


# Structure text: SMILES and molfiles

def structure_validity(spark, tables_dir):
    """Each registry row's structure classified as missing, invalid or valid SMILES."""
    return graph.validity(_t(spark, tables_dir, "sample_registry"))


def smiles_atoms(spark, tables_dir):
    """One row per atom of each distinct valid registry SMILES."""
    return graph.atom_rows(_t(spark, tables_dir, "sample_registry"))


def smiles_bonds(spark, tables_dir):
    """One row per bond of each distinct valid registry SMILES."""
    return graph.bond_rows(_t(spark, tables_dir, "sample_registry"))


def molecular_formula(spark, tables_dir):
    """Hill-order molecular formula of every registry row."""
    return graph.formulas(_t(spark, tables_dir, "sample_registry"))


def structure_size(spark, tables_dir):
    """Atom, bond, component, ring and charge counts per distinct valid structure."""
    return graph.sizes(_t(spark, tables_dir, "sample_registry"))


def element_census(spark, tables_dir):
    """Elements of the registry's distinct valid structures."""
    return graph.element_census(_t(spark, tables_dir, "sample_registry"))


def counterion_census(spark, tables_dir):
    """Counter-ions and solvents beside the main component."""
    return graph.counterion_census(_t(spark, tables_dir, "sample_registry"))


def molfile_validity(spark, tables_dir):
    """Each catalogue molfile classified as missing, invalid or ok V2000."""
    return molfiles.validity(_t(spark, tables_dir, "compound_structures"))


def molfile_atoms(spark, tables_dir):
    """One row per atom line of each valid catalogue molfile."""
    return molfiles.atom_rows(_t(spark, tables_dir, "compound_structures"))


def molfile_bonds(spark, tables_dir):
    """One row per bond line of each valid catalogue molfile."""
    return molfiles.bond_rows(_t(spark, tables_dir, "compound_structures"))


# Indexing runs

def _annotated_registry(spark, tables_dir):
    return indexing.annotate(src.structures(_t(spark, tables_dir, "sample_registry")))


def annotate_structures(spark, tables_dir):
    """Registry structures annotated with five keys, a fragment map and a status."""
    return _annotated_registry(spark, tables_dir)


def fragment_table(spark, tables_dir):
    """Registry structures to the fragment table, written and read back: one row per structure and fragment key."""
    return _written(spark, indexing.fragment_table(_annotated_registry(spark, tables_dir)), "fragment_table")


def status_report(spark, tables_dir):
    """Registry structures per indexing outcome."""
    return indexing.status_report(_annotated_registry(spark, tables_dir))


def raw_hash(spark, tables_dir):
    """H5 of every registry structure as given."""
    return indexing.raw_hashes(src.structures(_t(spark, tables_dir, "sample_registry")))


def layered_hashes(spark, tables_dir):
    """H1..H4 of every registry structure after standardization."""
    return indexing.structure_keys(src.structures(_t(spark, tables_dir, "sample_registry"))).drop("STRUCTURE", "H5")


def registry_fragment_keys(spark, tables_dir):
    """The five keys of every registry sample: what to join on to find a compound in another source."""
    keys = indexing.structure_keys(src.structures(_t(spark, tables_dir, "sample_registry")))
    return keys.select(F.col("STRUC_ID").alias("sample_id"), F.col("STRUCTURE").alias("smiles_iso"),
                       *(F.col(h).alias(h.lower()) for h in indexing.HASHES))


def standardize(spark, tables_dir):
    """What standardization does to each distinct registry structure."""
    return indexing.standardization_report(src.structures(_t(spark, tables_dir, "sample_registry")))


def enumerate_fragments(spark, tables_dir):
    """Ring-scaffold fragments of each distinct registry structure, mapped to parent atoms."""
    return indexing.fragments_by_text(src.structures(_t(spark, tables_dir, "sample_registry")))


def fragment_parent_atoms(spark, tables_dir):
    """Which atoms of each distinct registry structure belong to each of its ring scaffolds."""
    found = indexing.fragments_by_text(src.structures(_t(spark, tables_dir, "sample_registry")))
    return indexing.parent_atoms(found).select(F.col("STRUCTURE").alias("smiles_iso"), F.col("fragment_key").alias("fragment_h4"), "atom")


def scaffold_hierarchy(spark, tables_dir):
    """Which ring scaffold of the registry extends which by one ring system, and in how many structures."""
    found = indexing.fragments_by_text(src.structures(_t(spark, tables_dir, "sample_registry")))
    return indexing.scaffold_extensions(found).select(F.col("smaller").alias("smaller_h4"), F.col("larger").alias("larger_h4"),
                                                      "ring_systems", "structures")


def scaffold_substituents(spark, tables_dir):
    """The groups that hang on the ring scaffold of each distinct registry structure."""
    return substituents.substituents(_t(spark, tables_dir, "sample_registry"))


def substructure_search(spark, tables_dir):
    """Registry structures that contain each of a few common groups, and how often."""
    return substructures.substructures(_t(spark, tables_dir, "sample_registry"), SEARCHED)


def registry_fragment_export(spark, tables_dir):
    """Whole registry run: fragment table written as TSV part files, with run counts."""
    return indexing.export(_annotated_registry(spark, tables_dir), scratch_path(spark, "registry_fragments"))


def catalogue_fragment_export(spark, tables_dir):
    """Whole catalogue run: molfiles with public IDs indexed and written as TSV, with run counts."""
    structures = cat.structures(_t(spark, tables_dir, "compound_structures"), _t(spark, tables_dir, "id_lookup"))
    annotated = indexing.annotate(structures.select("STRUCTURE", "STRUC_ID"), kind="molfile")
    return indexing.export(annotated, scratch_path(spark, "catalogue_fragments"))


def id_list_fragment_export(spark, tables_dir):
    """Whole ID-list run: requested IDs resolved (misses kept as ID-only rows), indexed and written."""
    resolved = src.lookup(_t(spark, tables_dir, "sample_id_lines"), _t(spark, tables_dir, "sample_registry"))
    annotated = indexing.annotate(resolved.select("STRUCTURE", "STRUC_ID"))
    return indexing.export(annotated, scratch_path(spark, "id_list_fragments"))


def full_index_run(spark, tables_dir):
    """Each source read, indexed, exported to part files and loaded into one new load table, with the counts of every run."""
    folder, report = scratch_path(spark, "full_index_run"), None
    for kind in ("registry", "catalogue", "id_list"):
        counts = runs.run_source(kind, lambda name: _t(spark, tables_dir, name), f"{folder}/{kind}", f"{folder}/load_table", LOAD_TIME)
        report = counts if report is None else report.unionByName(counts)
    return report


def registry_catalogue_overlap(spark, tables_dir):
    """Registry samples and catalogue compounds that standardize to the same structure (equal H4)."""
    reg_keys = indexing.structure_keys(src.structures(_t(spark, tables_dir, "sample_registry")))
    cat_structs = cat.structures(_t(spark, tables_dir, "compound_structures"), _t(spark, tables_dir, "id_lookup"))
    cat_keys = indexing.structure_keys(cat_structs.select("STRUCTURE", "STRUC_ID"), kind="molfile")
    left = reg_keys.where("H4 IS NOT NULL").select(F.col("STRUC_ID").alias("sample_id"), "H4").distinct()
    right = cat_keys.where("H4 IS NOT NULL").select(F.col("STRUC_ID").alias("public_id"), "H4").distinct()
    return left.join(right, "H4").select("sample_id", "public_id", "H4")


# Streams

def change_feed_dedupe(spark, tables_dir):
    """The change feed as a stream, each change appended once to a cleaned change table."""
    out, ck = scratch_path(spark, "changes_clean"), scratch_path(spark, "changes_clean_ck")
    streams.dedupe_changes(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), out, ck)
    return spark.read.schema(SCHEMAS["registry_changes"]).parquet(out)


def change_counts_hourly(spark, tables_dir):
    """Changes per UTC hour and operation, counted over the change stream."""
    out, ck = scratch_path(spark, "change_counts"), scratch_path(spark, "change_counts_ck")
    streams.hourly_counts(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), out, ck)
    return spark.read.parquet(out)


def registry_change_apply(spark, tables_dir):
    """The registry after applying the change stream as upserts and deletes."""
    table, ck = scratch_path(spark, "registry_current"), scratch_path(spark, "registry_current_ck")
    streams.create_registry_table(_t(spark, tables_dir, "sample_registry"), table)
    streams.apply_stream(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), table, ck)
    return streams.read_registry_table(spark, table)


def compound_registration(spark, tables_dir):
    """Every present sample with the lasting number of its compound, and whether the registry ever held that compound before."""
    register, ck = scratch_path(spark, "compound_register"), scratch_path(spark, "compound_register_ck")
    registry = _t(spark, tables_dir, "sample_registry")
    compounds.create_register(registry, register)
    compounds.register_stream(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), register, ck)
    return compounds.read_register(spark, register, registry)


# Approximate and graph reports

def approx_fragment_heavy_hitters(spark, tables_dir):
    """Fragment keys holding at least 1% of fragment rows, from a bounded-memory one-pass summary."""
    return sketches.heavy_hitters(_t(spark, tables_dir, "fragment_store"))


def approx_similar_structures(spark, tables_dir):
    """Up to ten near neighbours per structure by fragment-set Jaccard, via MinHash LSH."""
    return sketches.similar_structures(_t(spark, tables_dir, "fragment_store"))


def scaffold_clusters(spark, tables_dir):
    """Connected components of ids sharing not overly common fragment keys."""
    return sketches.scaffold_clusters(_t(spark, tables_dir, "fragment_store"))


def map_structures(spark, tables_dir):
    """Registry structures through a user annotator (here the toolkit-free text-key example)."""
    return hooks.map_structures(src.structures(_t(spark, tables_dir, "sample_registry")), hooks.text_key_annotator)


def incremental_fragment_index(spark, tables_dir):
    """The fragment index kept current by the change stream: re-annotate upserts, drop deletes."""
    index, ck = scratch_path(spark, "fragment_index"), scratch_path(spark, "fragment_index_ck")
    index_streams.create_index(_t(spark, tables_dir, "sample_registry"), index)
    index_streams.index_stream(streams.change_stream(spark, f"{tables_dir}/registry_changes.parquet"), index, ck)
    return index_streams.read_index(spark, index)
