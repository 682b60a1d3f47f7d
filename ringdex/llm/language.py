"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the
product of its letters' vectors, each rotated by its place in the trigram
(binding); a text's profile is the sum of its trigrams' vectors (bundling). A
language's prototype is the sum over its training texts, and a text gets the
language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import in_fold, map_rows

DIMENSIONS = 1024
SYMBOLS = 64  # 0 between words, 1-26 for a-z, other letters share the rest
UNKNOWN = "und"


class Profiles:
    """Trigram vectors, made when first needed, and text profiles built from them."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        letters = rng.choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.placed = [np.roll(letters, place, axis=1) for place in range(3)]
        self.row = np.full(SYMBOLS**3, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        points = np.arange(0x110000)
        is_letter = np.fromiter(map(str.isalpha, map(chr, points)), bool, len(points))
        self.symbol = np.where(is_letter, 27 + points % (SYMBOLS - 27), 0).astype(np.uint8)
        self.symbol[97:123] = np.arange(1, 27)

    def trigrams(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter trigrams of a text and their counts; word ends count as a letter, runs of them as one."""
        lowered = (text or b"").decode("utf-8", "replace").lower()
        s = self.symbol[np.frombuffer(lowered.encode("utf-32-le", "replace"), "<u4")]
        if not s.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        s = np.r_[0, s, 0]
        s = s[np.r_[True, (s[1:] != 0) | (s[:-1] != 0)]].astype(np.int32)
        return np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)

    def bundle(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        new = grams[self.row[grams] < 0]
        if len(new):
            self.row[new] = np.arange(len(self.vectors), len(self.vectors) + len(new))
            a, b, c = self.placed
            bound = a[new // SYMBOLS**2] * b[new // SYMBOLS % SYMBOLS] * c[new % SYMBOLS]
            self.vectors = np.concatenate([self.vectors, bound])
        return counts.astype(np.float32) @ self.vectors[self.row[grams]].astype(np.float32)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 7) -> dict[str, np.ndarray]:
    """A prototype per language from all rows of `docs` that have a text and a language.

    Tasks add up trigram counts; one count per language and trigram (at most
    64^3 of these) is what remains of the corpus.
    """
    def make():
        profiles = Profiles(seed)

        def step(langs, texts):
            found: dict[str, np.ndarray] = {}
            for lang, text in zip(langs.to_pylist(), texts, strict=True):
                grams, counts = profiles.trigrams(text)
                if len(grams):
                    found.setdefault(lang, np.zeros(SYMBOLS**3, np.int64))[grams] += counts
            kept = {lang: np.flatnonzero(total) for lang, total in found.items()}
            return {"lang": [lang for lang, g in kept.items() for _ in g],
                    "gram": np.concatenate([np.empty(0, np.int64), *kept.values()]),
                    "n": np.concatenate([np.empty(0, np.int64), *(found[lang][g] for lang, g in kept.items())])}
        return step

    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(lang_col, text_col)
    totals = map_rows(rows, make, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles, out = Profiles(seed), {}
    table = totals.toPandas()
    for lang, part in sorted(table.groupby("lang"), key=lambda x: x[0]):
        vector = profiles.bundle(part["gram"].to_numpy(np.int64), part["n"].to_numpy(np.float64))
        out[lang] = vector / np.linalg.norm(vector)
    return out


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             seed: int = 7) -> DataFrame:
    """(doc_id, lang_pred, score) per row: the closest language and its cosine, cut to 0..1.

    Null texts, texts without a letter, and all texts when nothing was learned
    get `und` and score 0. Ties go to the first language in alphabetical order.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def make():
        profiles = Profiles(seed)

        def one(text):
            grams, counts = profiles.trigrams(text)
            if not len(grams) or not names:
                return UNKNOWN, 0.0
            vector = profiles.bundle(grams, counts)
            near = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
            best = int(near.argmax())
            return names[best], float(min(1.0, max(0.0, near[best])))

        def step(ids, texts):
            found = [one(t) for t in texts]
            return {"doc_id": ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return step
    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), make,
                    "doc_id long, lang_pred string, score double")


def held_out_predictions(docs: DataFrame, fold: int = 2, folds: int = 4) -> DataFrame:
    """Predict every document after learning from those outside one fold: doc_id, held_out, lang_pred, score."""
    prototypes = learn(docs.where(~in_fold("doc_id", fold, folds)))
    return identify(docs, prototypes).select("doc_id", in_fold("doc_id", fold, folds).alias("held_out"),
                                             "lang_pred", "score")
