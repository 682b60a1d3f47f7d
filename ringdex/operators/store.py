"""Analytics over the fragment load table.

The load table holds one row per (structure, fragment) with the layered keys
h1..h5 (coarse to fine; h5 is the structure as given), the ring-scaffold key
fragment_h4 and its text. Older loads stored empty fields as empty strings,
so "present" below means neither null nor empty.

Every report is a grouped aggregation. Grouping keys can be very skewed (a
control compound may carry a tenth of all rows), so reports use partial
aggregation before the shuffle and joins against one-row-per-key tables,
which AQE broadcasts when measured small or splits when skewed, instead of
window functions that would pull a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdex.sources.tables import LOAD_COLUMNS

HASH_COLUMNS = ["h1", "h2", "h3", "h4", "h5"]
TEXT_COLUMNS = ["id", "h1", "h2", "h3", "h4", "h5", "fragment_h4", "fragment_smiles", "source"]


def present(c: str | Column) -> Column:
    """Neither null nor the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


def blank_to_null(c: str) -> Column:
    return F.nullif(F.col(c), F.lit("")).alias(c)


def normalize(store: DataFrame) -> DataFrame:
    """Turn exactly-empty text fields into null; everything else is copied."""
    return store.select(*[blank_to_null(c) if c in TEXT_COLUMNS else F.col(c) for c in LOAD_COLUMNS])


def dedupe(store: DataFrame) -> DataFrame:
    """One row per distinct loaded row (created ignored), with its first load time.

    Grouping treats null as equal to null and keeps '' apart from null.
    """
    keys = [c for c in LOAD_COLUMNS if c != "created"]
    return store.groupBy(*keys).agg(F.min("created").alias("created"),
                                   F.count(F.lit(1)).alias("copies"))


def dictionary(store: DataFrame) -> DataFrame:
    """One canonical text per fragment key: the smallest present text."""
    text = F.nullif(F.col("fragment_smiles"), F.lit(""))
    return (store.where(present("fragment_h4"))
            .groupBy("fragment_h4")
            .agg(F.min(text).alias("fragment_smiles"),
                 F.count_distinct(text).alias("texts"),
                 F.count(F.lit(1)).alias("rows")))


def canonical_text(store: DataFrame) -> DataFrame:
    """fragment_h4 -> smallest present fragment_smiles (null if none)."""
    return (store.where(present("fragment_h4"))
            .groupBy("fragment_h4")
            .agg(F.min(F.nullif(F.col("fragment_smiles"), F.lit(""))).alias("fragment_smiles")))


def id_h4(store: DataFrame) -> DataFrame:
    """id -> smallest present h4 (null if none)."""
    return store.groupBy("id").agg(F.min(F.nullif(F.col("h4"), F.lit(""))).alias("h4"))


def fragment_map(store: DataFrame) -> DataFrame:
    """Per id: fragment key -> canonical text, as the annotated table holds it.

    Keys are deduplicated per id before the join with the dictionary, and the
    map is built from a sorted entry list so its order is repeatable. An id
    without keys gets a null map, never an empty one.
    """
    pairs = store.where(present("fragment_h4")).select("id", "fragment_h4").distinct()
    maps = (pairs.join(canonical_text(store), "fragment_h4", "left")
            .groupBy("id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("fragment_h4", "fragment_smiles")))).alias("fragments")))
    return id_h4(store).join(maps, "id", "left").select("id", "h4", "fragments")


def conflicts(store: DataFrame) -> DataFrame:
    """(key, text) pairs of fragment keys seen with two or more texts."""
    pairs = (store.where(present("fragment_h4") & present("fragment_smiles"))
             .groupBy("fragment_h4", "fragment_smiles")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")))
    multi = (pairs.groupBy("fragment_h4").agg(F.count(F.lit(1)).alias("_texts"))
             .where(F.col("_texts") >= 2).select("fragment_h4"))
    return pairs.join(multi, "fragment_h4", "left_semi")


def frequency(store: DataFrame) -> DataFrame:
    """Structures, rows and batches carrying each fragment key."""
    return (store.where(present("fragment_h4"))
            .groupBy("fragment_h4")
            .agg(F.count_distinct("id").alias("structures"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("batch_file").alias("batches")))


def top_fragments(store: DataFrame, k: int = 100) -> DataFrame:
    """The k keys carried by the most distinct ids, ties by key.

    orderBy + limit plans as TakeOrderedAndProject: each partition keeps its
    own top k and only those rows reach the final merge.
    """
    per_key = (store.where(present("fragment_h4"))
               .groupBy("fragment_h4")
               .agg(F.count_distinct("id").alias("structures"),
                    F.min(F.nullif(F.col("fragment_smiles"), F.lit(""))).alias("fragment_smiles")))
    top = per_key.orderBy(F.col("structures").desc(), F.col("fragment_h4").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("structures").desc(), F.col("fragment_h4").asc()))
    return top.select(rank.cast("int").alias("rank"), "fragment_h4", "fragment_smiles", "structures")


def month_calendar(months: DataFrame, column: str = "month") -> DataFrame:
    """Every first-of-month date from the smallest to the largest in `column`."""
    bounds = months.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(column))


def first_seen(store: DataFrame) -> DataFrame:
    """New fragment keys per calendar month (UTC) and the running total.

    Months without rows are filled from a generated calendar; the running sum
    runs over that small, already aggregated table.
    """
    rows = store.where(present("fragment_h4")).select(
        "fragment_h4", F.trunc(F.col("created"), "month").alias("month"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    new_keys = (rows.groupBy("fragment_h4").agg(F.min("month").alias("month"))
                .groupBy("month").agg(F.count(F.lit(1)).alias("new_keys")))
    calendar = month_calendar(per_month)
    filled = (calendar.join(per_month, "month", "left").join(new_keys, "month", "left")
              .select("month", F.coalesce("rows", F.lit(0)).alias("rows"),
                      F.coalesce("new_keys", F.lit(0)).alias("new_keys")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_keys", F.sum("new_keys").over(running).cast("long"))


def count_distribution(store: DataFrame) -> DataFrame:
    """How many ids have n distinct fragment keys, for every n that occurs."""
    per_id = store.groupBy("id").agg(
        F.count_distinct(F.nullif(F.col("fragment_h4"), F.lit(""))).cast("int").alias("fragments"))
    dist = per_id.groupBy("fragments").agg(F.count(F.lit(1)).alias("structures"))
    total = F.sum("structures").over(Window.partitionBy(F.lit(1)))
    return dist.withColumn("share", F.col("structures") / total)


def key_sets(store: DataFrame, owner: str) -> DataFrame:
    """Distinct (owner, fragment_h4) pairs; an empty id is an id, an empty key is none."""
    known = F.col(owner).isNotNull() if owner == "id" else present(owner)
    return (store.where(known & present("fragment_h4"))
            .select(owner, "fragment_h4").distinct())


def cooccurrence(store: DataFrame, min_structures: int = 2) -> DataFrame:
    """Pairs of fragment keys found together in at least `min_structures` ids, with lift.

    Pairs are generated inside each id's own set of distinct keys, which the
    fragmenter bounds, never across the ids sharing a key; identical pairs
    from many ids are combined map-side before the shuffle.
    """
    pairs = key_sets(store, "id")
    sets = pairs.groupBy("id").agg(F.array_sort(F.collect_list("fragment_h4")).alias("k"))
    n_sets = pairs.agg(F.count_distinct("id")).scalar()
    key_counts = pairs.groupBy("fragment_h4").agg(F.count(F.lit(1)).alias("c"))
    pair_col = F.explode(F.expr(
        "flatten(transform(sequence(1, size(k)), i -> "
        "transform(slice(k, i + 1, size(k)), b -> named_struct('a', k[i - 1], 'b', b))))"))
    together = (sets.where(F.size("k") >= 2).select(pair_col.alias("p"))
                .groupBy(F.col("p.a").alias("fragment_a"), F.col("p.b").alias("fragment_b"))
                .agg(F.count(F.lit(1)).alias("structures"))
                .where(F.col("structures") >= min_structures))
    ca = key_counts.select(F.col("fragment_h4").alias("fragment_a"), F.col("c").alias("ca"))
    cb = key_counts.select(F.col("fragment_h4").alias("fragment_b"), F.col("c").alias("cb"))
    return (together.join(ca, "fragment_a").join(cb, "fragment_b")
            .select("fragment_a", "fragment_b", "structures",
                    (F.col("structures").cast("double") * n_sets
                     / (F.col("ca").cast("double") * F.col("cb"))).alias("lift")))


def same_structure_groups(store: DataFrame) -> DataFrame:
    """(h4, id) rows of h4 groups holding two or more ids, with a representative."""
    rows = store.where(present("h4"))
    stats = (rows.groupBy("h4")
             .agg(F.count_distinct("id").alias("group_ids"),
                  F.min("id").alias("representative"),
                  F.count_distinct(F.nullif(F.col("h5"), F.lit(""))).alias("forms"))
             .where(F.col("group_ids") >= 2))
    return (rows.select("h4", "id").distinct().join(stats, "h4")
            .select("h4", "id", "group_ids", "representative", "forms"))


def salt_form_groups(store: DataFrame) -> DataFrame:
    """Standardized keys h4 seen with two or more raw keys h5."""
    return (store.where(present("h4") & present("h5"))
            .groupBy("h4")
            .agg(F.count_distinct("h5").alias("forms"), F.count_distinct("id").alias("ids"),
                 F.min("h5").alias("first_h5"))
            .where(F.col("forms") >= 2))


def stereo_variant_groups(store: DataFrame) -> DataFrame:
    """Keys h3 seen with two or more finer keys h4."""
    return (store.where(present("h3") & present("h4"))
            .groupBy("h3")
            .agg(F.count_distinct("h4").alias("variants"), F.count_distinct("id").alias("ids"))
            .where(F.col("variants") >= 2))


def hash_layer_rollup(store: DataFrame) -> DataFrame:
    """Distinct ids and finer keys under each coarse key h1."""
    aggs = [F.count_distinct("id").alias("ids")] + [
        F.count_distinct(F.nullif(F.col(h), F.lit(""))).alias(f"{h}_values") for h in HASH_COLUMNS[1:]]
    return store.where(present("h1")).groupBy("h1").agg(*aggs)


def samples_by_fragment(store: DataFrame) -> DataFrame:
    """Inverted index: fragment key -> ids carrying it, with text and id's h4."""
    return (key_sets(store, "id")
            .join(canonical_text(store), "fragment_h4", "left")
            .join(id_h4(store), "id", "left")
            .select("fragment_h4", "id", "fragment_smiles", "h4"))


def scaffold_set_groups(store: DataFrame) -> DataFrame:
    """Fragment-key sets shared by two or more structures (distinct h4)."""
    sets = (key_sets(store, "h4").groupBy("h4")
            .agg(F.array_sort(F.collect_list("fragment_h4")).alias("fragments")))
    return (sets.groupBy("fragments")
            .agg(F.count(F.lit(1)).alias("structures"), F.min("h4").alias("first_h4"))
            .where(F.col("structures") >= 2))


def batch_report(store: DataFrame) -> DataFrame:
    """Health of each (batch_file, source): counts, empties, times, repeated rows.

    Repeated rows are found by first collapsing identical rows (created
    ignored), which also shrinks the input of the per-batch aggregation.
    """
    content = ["id"] + HASH_COLUMNS + ["fragment_h4", "fragment_smiles"]
    distinct_rows = (store.groupBy("batch_file", "source", *content)
                     .agg(F.count(F.lit(1)).alias("n"), F.min("created").alias("lo"),
                          F.max("created").alias("hi")))
    id_only = ~present("h1")
    empty = F.greatest(*[(F.col(c) == "").cast("int") for c in content[1:]]) == 1
    return (distinct_rows.groupBy("batch_file", "source")
            .agg(F.sum("n").alias("rows"),
                 F.count_distinct("id").alias("ids"),
                 F.sum(F.when(id_only, F.col("n")).otherwise(0)).alias("id_only"),
                 F.sum(F.when(F.coalesce(empty, F.lit(False)), F.col("n")).otherwise(0)).alias("empty_fields"),
                 F.min("lo").alias("first_created"), F.max("hi").alias("last_created"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows")))


# Equivalent SQL (DuckDB) for the reports above, over a view named fragment_store.
FRAGMENT_STORE_NORMALIZE_SQL = """
SELECT nullif(id, '') AS id, nullif(h1, '') AS h1, nullif(h2, '') AS h2, nullif(h3, '') AS h3,
       nullif(h4, '') AS h4, nullif(h5, '') AS h5, nullif(fragment_h4, '') AS fragment_h4,
       nullif(fragment_smiles, '') AS fragment_smiles, nullif(source, '') AS source, created, batch_file
FROM fragment_store
"""

FRAGMENT_STORE_DEDUPE_SQL = """
SELECT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles, source, batch_file,
       min(created) AS created, count(*) AS copies
FROM fragment_store
GROUP BY id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles, source, batch_file
"""

FRAGMENT_DICTIONARY_SQL = """
SELECT fragment_h4, min(nullif(fragment_smiles, '')) AS fragment_smiles,
       count(DISTINCT nullif(fragment_smiles, '')) AS texts, count(*) AS rows
FROM fragment_store WHERE fragment_h4 <> '' GROUP BY fragment_h4
"""

FRAGMENT_MAP_SQL = """
WITH d AS (SELECT fragment_h4, min(nullif(fragment_smiles, '')) AS s FROM fragment_store
           WHERE fragment_h4 <> '' GROUP BY fragment_h4),
     p AS (SELECT DISTINCT id, fragment_h4 FROM fragment_store WHERE fragment_h4 <> ''),
     m AS (SELECT p.id, map(list(p.fragment_h4 ORDER BY p.fragment_h4), list(d.s ORDER BY p.fragment_h4)) AS fragments
           FROM p JOIN d ON p.fragment_h4 = d.fragment_h4 GROUP BY p.id),
     i AS (SELECT id, min(nullif(h4, '')) AS h4 FROM fragment_store GROUP BY id)
SELECT i.id, i.h4, m.fragments FROM i LEFT JOIN m ON i.id = m.id
"""

FRAGMENT_CONFLICTS_SQL = """
WITH p AS (SELECT fragment_h4, fragment_smiles, count(*) AS rows, count(DISTINCT id) AS ids
           FROM fragment_store WHERE fragment_h4 <> '' AND fragment_smiles <> ''
           GROUP BY fragment_h4, fragment_smiles)
SELECT * FROM p WHERE fragment_h4 IN (SELECT fragment_h4 FROM p GROUP BY fragment_h4 HAVING count(*) >= 2)
"""

FRAGMENT_FREQUENCY_SQL = """
SELECT fragment_h4, count(DISTINCT id) AS structures, count(*) AS rows, count(DISTINCT batch_file) AS batches
FROM fragment_store WHERE fragment_h4 <> '' GROUP BY fragment_h4
"""

TOP_FRAGMENTS_SQL = """
WITH k AS (SELECT fragment_h4, count(DISTINCT id) AS structures, min(nullif(fragment_smiles, '')) AS fragment_smiles
           FROM fragment_store WHERE fragment_h4 <> '' GROUP BY fragment_h4)
SELECT CAST(row_number() OVER (ORDER BY structures DESC, fragment_h4) AS INTEGER) AS rank,
       fragment_h4, fragment_smiles, structures
FROM k ORDER BY structures DESC, fragment_h4 LIMIT 100
"""

FRAGMENT_FIRST_SEEN_SQL = """
WITH r AS (SELECT fragment_h4, CAST(date_trunc('month', created) AS DATE) AS month
           FROM fragment_store WHERE fragment_h4 <> ''),
     pm AS (SELECT month, count(*) AS rows FROM r GROUP BY month),
     nk AS (SELECT month, count(*) AS new_keys FROM (SELECT fragment_h4, min(month) AS month FROM r GROUP BY 1) GROUP BY month),
     cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM pm)
SELECT cal.month, coalesce(rows, 0) AS rows, coalesce(new_keys, 0) AS new_keys,
       CAST(sum(coalesce(new_keys, 0)) OVER (ORDER BY cal.month) AS BIGINT) AS cumulative_keys
FROM cal LEFT JOIN pm ON cal.month = pm.month LEFT JOIN nk ON cal.month = nk.month
"""

FRAGMENT_COUNT_DISTRIBUTION_SQL = """
WITH i AS (SELECT id, CAST(count(DISTINCT nullif(fragment_h4, '')) AS INTEGER) AS fragments
           FROM fragment_store GROUP BY id)
SELECT fragments, count(*) AS structures, count(*) / sum(count(*)) OVER () AS share
FROM i GROUP BY fragments
"""

FRAGMENT_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT id, fragment_h4 FROM fragment_store WHERE fragment_h4 <> ''),
     n AS (SELECT count(DISTINCT id) AS n FROM p),
     c AS (SELECT fragment_h4, count(*) AS c FROM p GROUP BY fragment_h4),
     t AS (SELECT a.fragment_h4 AS fragment_a, b.fragment_h4 AS fragment_b, count(*) AS structures
           FROM p a JOIN p b ON a.id = b.id AND a.fragment_h4 < b.fragment_h4
           GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT fragment_a, fragment_b, structures, structures * n / (ca.c * cb.c) AS lift
FROM t JOIN c ca ON t.fragment_a = ca.fragment_h4 JOIN c cb ON t.fragment_b = cb.fragment_h4, n
"""

SAME_STRUCTURE_GROUPS_SQL = """
WITH r AS (SELECT * FROM fragment_store WHERE h4 <> ''),
     s AS (SELECT h4, count(DISTINCT id) AS group_ids, min(id) AS representative,
                  count(DISTINCT nullif(h5, '')) AS forms FROM r GROUP BY h4 HAVING count(DISTINCT id) >= 2)
SELECT DISTINCT r.h4, r.id, s.group_ids, s.representative, s.forms FROM r JOIN s ON r.h4 = s.h4
"""

SALT_FORM_GROUPS_SQL = """
SELECT h4, count(DISTINCT h5) AS forms, count(DISTINCT id) AS ids, min(h5) AS first_h5
FROM fragment_store WHERE h4 <> '' AND h5 <> '' GROUP BY h4 HAVING count(DISTINCT h5) >= 2
"""

STEREO_VARIANT_GROUPS_SQL = """
SELECT h3, count(DISTINCT h4) AS variants, count(DISTINCT id) AS ids
FROM fragment_store WHERE h3 <> '' AND h4 <> '' GROUP BY h3 HAVING count(DISTINCT h4) >= 2
"""

HASH_LAYER_ROLLUP_SQL = """
SELECT h1, count(DISTINCT id) AS ids, count(DISTINCT nullif(h2, '')) AS h2_values,
       count(DISTINCT nullif(h3, '')) AS h3_values, count(DISTINCT nullif(h4, '')) AS h4_values,
       count(DISTINCT nullif(h5, '')) AS h5_values
FROM fragment_store WHERE h1 <> '' GROUP BY h1
"""

SAMPLES_BY_FRAGMENT_SQL = """
WITH p AS (SELECT DISTINCT fragment_h4, id FROM fragment_store WHERE fragment_h4 <> ''),
     d AS (SELECT fragment_h4, min(nullif(fragment_smiles, '')) AS fragment_smiles FROM fragment_store
           WHERE fragment_h4 <> '' GROUP BY fragment_h4),
     i AS (SELECT id, min(nullif(h4, '')) AS h4 FROM fragment_store GROUP BY id)
SELECT p.fragment_h4, p.id, d.fragment_smiles, i.h4
FROM p LEFT JOIN d ON p.fragment_h4 = d.fragment_h4 LEFT JOIN i ON p.id = i.id
"""

SCAFFOLD_SET_GROUPS_SQL = """
WITH s AS (SELECT h4, list(DISTINCT fragment_h4 ORDER BY fragment_h4) AS fragments FROM fragment_store
           WHERE h4 <> '' AND fragment_h4 <> '' GROUP BY h4)
SELECT fragments, count(*) AS structures, min(h4) AS first_h4 FROM s GROUP BY fragments HAVING count(*) >= 2
"""

STORE_BATCH_REPORT_SQL = """
SELECT batch_file, source, count(*) AS rows, count(DISTINCT id) AS ids,
       sum(CASE WHEN h1 IS NULL OR h1 = '' THEN 1 ELSE 0 END) AS id_only,
       sum(CASE WHEN h1 = '' OR h2 = '' OR h3 = '' OR h4 = '' OR h5 = '' OR fragment_h4 = ''
                OR fragment_smiles = '' THEN 1 ELSE 0 END) AS empty_fields,
       min(created) AS first_created, max(created) AS last_created,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles
                   FROM fragment_store s2 WHERE s2.batch_file = s.batch_file AND s2.source = s.source)) AS repeated_rows
FROM fragment_store s GROUP BY batch_file, source
"""
