"""Small inputs, made up for these tests, that once gave wrong results or stopped a job."""

import datetime as dt

from ringdex import jobs
from ringdex.operators import graph, molfiles
from ringdex.operators.components import connected_components
from ringdex.plans.indexing import annotate, preview
from tests.conftest import tables


def test_history_does_not_depend_on_partitions(spark):
    was = spark.conf.get("spark.sql.shuffle.partitions")
    counts = set()
    for n in ("4", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        counts.add(jobs.registry_history(spark, tables("0.01")).count())
    spark.conf.set("spark.sql.shuffle.partitions", was)
    assert len(counts) == 1


def test_change_stream_reads_a_table_folder(spark, tmp_path):
    changes = spark.read.parquet(f"{tables()}/registry_changes.parquet")
    changes.repartition(5).write.parquet(str(tmp_path / "registry_changes.parquet"))
    want = changes.select("change_id").distinct().count()
    assert want == jobs.change_feed_dedupe(spark, str(tmp_path)).count() == jobs.change_feed_dedupe(spark, tables()).count()


def test_short_molfiles_are_invalid(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a\nb"), (4, "x\n\ny")], "molregno long, molfile string")
    status = {r.molregno: r.status for r in molfiles.validity(df).collect()}
    assert status == {1: "missing", 2: "invalid", 3: "invalid", 4: "invalid"}
    assert molfiles.atom_rows(df).count() == 0


def test_load_time_is_utc():
    assert jobs.LOAD_TIME == dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    assert jobs.AS_OF_TIME == dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def test_preview_accepts_map_columns(spark):
    df = spark.sql("SELECT id, map('a', id) AS m FROM range(5)")
    assert [r.id for r in preview(df, 2).collect()] == [0, 1]


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + k) for k in range(1, 50)] + [(1020, 999), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(999, 1050), 999)}


def test_single_bond_between_aromatic_rings_is_marked(spark):
    df = spark.createDataFrame([("c1ccccc1-c1ccccc1", "a")], "STRUCTURE string, STRUC_ID string")
    row = annotate(df, kind="smiles").first().asDict(recursive=True)
    texts = next(v for v in row.values() if isinstance(v, dict)).values()
    assert any("-%" in t for t in texts), texts


def test_parts_joined_by_one_ring_label_are_no_ring(spark):
    df = spark.createDataFrame([("C1.C1",), ("CC1.C1",), ("C12.C1C2",), ("C1CC1",)], "smiles_iso string")
    found = {r.smiles_iso: (r.rings, r.ring_systems) for r in graph.sizes(df).collect()}
    assert found == {"C1.C1": (0, 0), "CC1.C1": (0, 0), "C12.C1C2": (1, 1), "C1CC1": (1, 1)}
