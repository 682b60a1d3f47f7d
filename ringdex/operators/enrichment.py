"""Which ring scaffolds a list of samples carries more often than chance would have it."""

from __future__ import annotations

from math import exp, lgamma

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ringdex.operators.store import present


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def tail_probability(found: int, drawn: int, carriers: int, total: int) -> float:
    """Chance of `found` or more carriers among `drawn` ids taken without replacement from `total`.

    Sums the hypergeometric terms from the observed count away from the mean,
    where they shrink quickly, and stops when they no longer matter.
    """
    least, most = max(0, drawn + carriers - total), min(drawn, carriers)
    if found <= least:
        return 1.0
    upward = found * total > drawn * carriers
    at = found if upward else found - 1
    first = exp(_log_choose(carriers, at) + _log_choose(total - carriers, drawn - at) - _log_choose(total, drawn))
    term = whole = 1.0
    while term > whole * 1e-17 and (at < most if upward else at > least):
        if upward:
            term *= (carriers - at) * (drawn - at) / ((at + 1) * (total - carriers - drawn + at + 1))
            at += 1
        else:
            term *= at * (total - carriers - drawn + at) / ((carriers - at + 1) * (drawn - at + 1))
            at -= 1
        whole += term
    return min(1.0, first * whole) if upward else max(0.0, 1.0 - first * whole)


@F.pandas_udf(DoubleType())
def _p_value(found: pd.Series, drawn: pd.Series, carriers: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([tail_probability(*row) for row in zip(*(c.tolist() for c in (found, drawn, carriers, total)), strict=True)],
                     dtype="float64")


def scaffold_enrichment(lists: DataFrame, store: DataFrame) -> DataFrame:
    """Per list and scaffold key: members, expected, enrichment and p_value.

    A list's members are its distinct values that are ids of the load table.
    expected is the number of carriers that as many random ids would hold on
    average, and p_value the chance of at least as many as found. Every key that
    a member carries has a row. Ids and keys are made distinct before they are
    joined, so repeated lines and loads change nothing.
    """
    ids = store.select("id").distinct()
    pairs = store.where(present("fragment_h4")).select("id", "fragment_h4").distinct()
    members = lists.select("list_file", F.col("value").alias("id")).distinct().join(ids, "id")
    drawn = members.groupBy("list_file").agg(F.count(F.lit(1)).alias("drawn"))
    carriers = pairs.groupBy("fragment_h4").agg(F.count(F.lit(1)).alias("carriers"))
    found = members.join(pairs, "id").groupBy("list_file", "fragment_h4").agg(F.count(F.lit(1)).alias("members"))
    total = F.lit(ids.count())
    expected = F.col("drawn").cast("double") * F.col("carriers") / total
    return found.join(drawn, "list_file").join(carriers, "fragment_h4").select(
        "list_file", "fragment_h4", "members", expected.alias("expected"), (F.col("members") / expected).alias("enrichment"),
        _p_value("members", "drawn", "carriers", total).alias("p_value"))
