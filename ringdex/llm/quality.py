"""Quality rules for documents, as Spark SQL expressions only.

Two base rules reject very short texts and texts that repeat themselves. The
rest is judged by how natural a text looks: the shares of its character classes
and of common words are compared with those of each reference language by
Jensen-Shannon divergence, and a text far from every language is rejected. Short
texts have too few words for such shares and are not judged this way.

Every language that labelled documents bring is a reference; its common words are
those that most of its documents use. The references are learned from all labelled
documents, all other figures come from each whole text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdex.llm.text import SPACE

# Character classes without a common member; the last bin of a histogram holds all other characters.
CLASSES = {"lower": r"\p{Ll}", "space": SPACE, "upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r".,;:!?'\"()\-", "symbol": "#*$%&|<>"}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10          # base rule
MAX_REPEATED = 20       # base rule: percent of words in repeated windows
WINDOW = 5
JUDGED_WORDS = 50       # shorter texts pass the comparison with the languages
MAX_DISTANCE = 0.21     # mean of the class and word distances to the nearest language
LEAST_ROWS = 5          # languages with fewer documents that are long enough give no reference
COMMON_WORDS = 12       # words of each language that have a bin of their own


class References(NamedTuple):
    """Common words of all languages, and each language's mean shares of character classes and of these words."""

    words: list[str]
    shares: dict[str, dict[str, list[float]]]


def _let(value: Column, body) -> Column:
    """body(value), with the value computed once even where the body repeats it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def _repeat_words(words: Column) -> Column:
    """Number of words covered by five-word windows that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(order, lambda s: F.sort_array(F.transform(F.filter(F.transform(s, lambda e, k: F.struct(
            e["i"].alias("i"), (F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                                | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))).alias("twice"))),
            lambda e: e["twice"]), lambda e: e["i"])))
        return _let(starts, lambda s: F.aggregate(F.transform(
            s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda n, x: n + x))

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))
    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda n, x: n + x)
    return _let(total, lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(F.lit(0.0))))


def _class_counts(text: Column) -> Column:
    """Characters per class. Each class is taken out of what the ones before it left, so the text soon gets short."""
    def count(rest: Column, todo: list[str], counts: list[Column]) -> Column:
        if not todo:
            return F.array(*counts, F.char_length(rest))
        return _let(F.regexp_replace(rest, f"[{todo[0]}]+", ""), lambda left: count(
            left, todo[1:], [*counts, F.char_length(rest) - F.char_length(left)]))
    return count(text, list(CLASSES.values()), [])


def _common_counts(words: Column, bins: list[str]) -> Column:
    """Occurrences of each common word, and in the last bin all other words."""
    if not bins:
        return F.array(F.size(words))
    common = F.transform(F.filter(words, lambda w: F.lower(w).isin(bins)), F.lower)
    return _let(common, lambda c: F.concat(
        F.transform(F.array(*map(F.lit, bins)), lambda b: F.size(c) - F.size(F.array_remove(c, b))),
        F.array(F.size(words) - F.size(c))))


def measures(text: Column, common_words: list[str]) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the two histograms of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def fields(words: Column, classes: Column) -> Column:
        bins = dict(zip(CLASSES, (classes[i] for i in range(len(CLASSES))), strict=True))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.char_length(text) - bins["space"]).cast("long").alias("word_chars"),
            bins["symbol"].cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            classes.alias("classes"), _common_counts(words, common_words).alias("common"))
    return _let(words_of(text), lambda words: _let(_class_counts(text), lambda classes: fields(words, classes)))


def _common_words(docs: DataFrame, text_col: str, lang_col: str) -> list[str]:
    """The words that most documents of a language use, for all languages together.

    Counts are added up where texts are read, so words are shuffled once a task, not once a document.
    """
    lang = F.col(lang_col)
    sizes = docs.where(lang.isNotNull()).groupBy(lang.alias("lang")).count().where(F.col("count") >= LEAST_ROWS).select("lang")
    used = _let(words_of(F.lower(F.col(text_col))), lambda w: F.when(F.size(w) >= JUDGED_WORDS, F.array_distinct(w)))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (docs.select(lang.alias("lang"), text_col).join(F.broadcast(sizes), "lang")
           .select("lang", F.explode(used).alias("word")).groupBy("lang", "word").count()
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS))
    return sorted({r["word"] for r in top.select("word").collect()})


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Common words, and mean character-class and common-word shares, of each language in `lang_col`.

    All documents of known language count, but for those too short to judge.
    A few short rows per language reach the driver.
    """
    common = _common_words(docs, text_col, lang_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    shares = _let(words_of(text), lambda words: F.when(F.size(words) >= JUDGED_WORDS, F.struct(
        _let(_class_counts(text), _shares).alias("c"), _let(_common_counts(words, common), _shares).alias("w"))))
    sizes = {"c": len(CLASSES) + 1, "w": len(common) + 1}
    means = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), shares.alias("s")).groupBy("lang").agg(
        F.count("s").alias("n"), *(F.array(*(F.avg(F.get(F.col("s")[k], F.lit(i))) for i in range(n))).alias(k) for k, n in sizes.items()))
    return References(common, {r["lang"]: {"classes": r["c"], "common": r["w"]} for r in means.where(F.col("n") >= LEAST_ROWS).collect()})


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: the root of the divergence in bits, 0 to 1."""
    def term(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    parts = F.zip_with(p, q, lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))


def judge(text: Column, references: References) -> Column:
    """The five counts, base_failed, class_distance, word_distance and kept of a text.

    The distances are those to the nearest reference language; they are null
    for texts under 50 words and when there are no references, and such texts
    are kept if they pass the base rules. Null and empty texts have no words and
    fail. The work is one pass over the rows, without a shuffle.
    """
    def nearest(counts: Column, name: str) -> Column:
        if not references.shares:
            return F.lit(None).cast("double")
        return _let(_shares(counts), lambda p: F.array_min(F.array(*(
            js_distance(p, F.array(*map(F.lit, r[name]))) for _, r in sorted(references.shares.items())))))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
        judged = m["n_words"] >= JUDGED_WORDS
        distances = F.struct(F.when(judged, nearest(m["classes"], "classes")).alias("c"),
                             F.when(judged, nearest(m["common"], "common")).alias("w"))
        return _let(distances, lambda d: F.struct(
            *(m[n].alias(n) for n in COUNTS), failed.alias("base_failed"), d["c"].alias("class_distance"),
            d["w"].alias("word_distance"),
            (~failed & F.coalesce((d["c"] + d["w"]) / 2 <= MAX_DISTANCE, F.lit(True))).alias("kept")))

    return _let(measures(text, references.words), verdict)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the five counts, base_failed, kept and both distances."""
    judged = docs.select("doc_id", judge(F.col("text"), learn_references(docs)).alias("_q"))
    names = [*COUNTS, "base_failed", "kept", "class_distance", "word_distance"]
    return judged.select("doc_id", *(F.col(f"_q.{n}").alias(n) for n in names))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they are.

    Each row is judged by its text alone, so copies share their fate; rows without text go.
    """
    return docs.where(judge(F.col("text"), learn_references(docs))["kept"])
