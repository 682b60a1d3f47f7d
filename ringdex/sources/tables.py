"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema skips inference, fixes the column types a job
relies on and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ringdex.session import use_utc

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sample_registry": _schema(("sample_id", S), ("smiles_iso", S), ("registered", TS)),
    "registry_changes": _schema(("change_id", L), ("sample_id", S), ("op", S), ("smiles_iso", S),
                                ("changed_at", TS), ("received_at", TS)),
    "sample_id_lines": _schema(("list_file", S), ("line_no", L), ("value", S)),
    "compound_structures": _schema(("molregno", L), ("molfile", S)),
    "id_lookup": _schema(("public_id", S), ("entity_type", S), ("entity_id", L)),
    "fragment_lines": _schema(("batch_file", S), ("line_no", L), ("line", S)),
    "fragment_store": _schema(("id", S), ("h1", S), ("h2", S), ("h3", S), ("h4", S), ("h5", S),
                              ("fragment_h4", S), ("fragment_smiles", S), ("source", S),
                              ("created", TS), ("batch_file", S)),
}

LOAD_COLUMNS = ["id", "h1", "h2", "h3", "h4", "h5", "fragment_h4", "fragment_smiles",
                "source", "created", "batch_file"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, `<tables_dir>/<name>.parquet`, with its schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
