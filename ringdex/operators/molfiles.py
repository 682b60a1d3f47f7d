"""Catalogue molfiles: validity, atom rows and bond rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.functions import molfile as M
from ringdex.operators.graph import settle

PARSE_COLUMNS = ["_ml", "_mn", "_mm", "_ok", "_has_chg", "_chg", "_iso", "_mat", "_mbd"]


def with_molfile(df: DataFrame, text: str = "molfile") -> DataFrame:
    """Add the parse of molfile column `text`: lines, counts, validity, atoms and bonds."""
    ok, n, m = M.counts_sql()
    lines = settle(df.withColumn("_ml", F.when(F.col(text).isNotNull(), F.expr(M.lines_sql(f"`{text}`")))))
    parsed = settle(lines.withColumn("_mn", F.expr(n)).withColumn("_mm", F.expr(m)))
    good = F.col("_ok")
    props = settle(parsed
                   .withColumn("_ok", F.coalesce(F.expr(M.valid_sql()), F.lit(False)))
                   .withColumn("_has_chg", F.expr("exists(_ml, l -> startswith(l, 'M  CHG'))"))
                   .withColumn("_chg", F.when(good, F.expr(M.property_map_sql("CHG"))))
                   .withColumn("_iso", F.when(good, F.expr(M.property_map_sql("ISO")))))
    return (props.withColumn("_mat", F.when(good, F.expr(M.atoms_sql())))
            .withColumn("_mbd", F.when(good, F.expr(M.bonds_sql()))))


def validity(compounds: DataFrame) -> DataFrame:
    """Per catalogue row: missing, invalid or ok, with atom and bond counts when ok."""
    p = with_molfile(compounds.select("molregno", "molfile"))
    status = F.when(F.col("molfile").isNull(), "missing").when(F.col("_ok"), "ok").otherwise("invalid")
    return p.select("molregno", status.alias("status"),
                    F.when(F.col("_ok"), F.col("_mn")).cast("int").alias("atoms"),
                    F.when(F.col("_ok"), F.col("_mm")).cast("int").alias("bonds"))


def atom_rows(compounds: DataFrame) -> DataFrame:
    """One row per atom line of each valid molfile."""
    p = with_molfile(compounds.select("molregno", "molfile")).where("_ok")
    return (p.select("molregno", F.posexplode("_mat").alias("i", "a"))
            .select("molregno", (F.col("i") + 1).cast("int").alias("atom"), F.col("a.el").alias("element"),
                    F.col("a.x").alias("x"), F.col("a.y").alias("y"), F.col("a.chg").cast("int").alias("charge"),
                    F.col("a.iso").cast("int").alias("isotope"), F.col("a.par").cast("int").alias("parity")))


def bond_rows(compounds: DataFrame) -> DataFrame:
    """One row per bond line of each valid molfile, atoms as written."""
    p = with_molfile(compounds.select("molregno", "molfile")).where("_ok")
    return (p.select("molregno", F.posexplode("_mbd").alias("i", "b"))
            .select("molregno", (F.col("i") + 1).cast("int").alias("bond"), F.col("b.a").cast("int").alias("a"),
                    F.col("b.b").cast("int").alias("b"), F.col("b.t").cast("int").alias("bond_type"),
                    F.col("b.st").cast("int").alias("stereo")))
