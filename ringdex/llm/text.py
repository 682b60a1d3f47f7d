"""Reading documents and splitting text, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: words are the runs between these characters. bytes.split()
# splits at exactly this set.
SPACE = r"\x20\x09-\x0D"
STEP_ROWS, STEP_BYTES = 1000, 4 << 20  # what a task turns into Python objects at a time


class Memo(dict):
    """Results of a slow function of one argument. Those not asked for lately are forgotten.

    Holds at most twice `limit` results: when one generation is full, the next
    begins, and takes over what is still in use.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        found = self.older.get(key)
        return self.keep(key, self.make(key) if found is None else found)

    def keep(self, key, value):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Whether the CRC-32 of the id's decimal text falls in this fold; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def steps(batch: pa.RecordBatch, text_col: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a step are few and small; a longer text makes a step of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        most = int(ends[start] - sizes[start]) + STEP_BYTES
        stop = min(max(int(np.searchsorted(ends, most, "right")), start + 1), start + STEP_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def map_rows(df: DataFrame, make: Callable[[], Callable[[list, list], dict]], schema: str) -> DataFrame:
    """Apply a function of two columns (ids, texts as bytes or None) to every Arrow batch.

    `make` runs once per task and returns the function, which gives output
    columns as a dict of lists or arrays; they may hold another number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in steps(batch):
                yield pa.RecordBatch.from_pydict(step(part.column(0), part.column(1).cast(pa.binary()).to_pylist()))
    return df.mapInArrow(run, schema)
