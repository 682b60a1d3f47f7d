"""Scoring texts with a smoothed n-gram model run as a weighted backoff automaton.

The model predicts the bytes of a text's words, each followed by a space, and
then the end of the text. States are contexts of up to four bytes; an arc reads
one byte and adds its log-probability, and a failure arc drops the context's
first byte at the price of its backoff weight. Following failure arcs is done
once, when the tables are built, so scoring is a single left-to-right walk that
carries a state and a sum. A word seen in training also has an arc of its own,
weighted by how often it occurs: a word's probability is the mean of its
spelled and its whole-word probability, and that of an unseen word is half its
spelled one.

Probabilities use interpolated Witten-Bell smoothing, so the bytes after any
context add up to one. Every context seen in training counts. Those that make up
at least one in 200,000 of the training bytes are states of the automaton, which
every task holds, together with the weights of single sequences that make up one in
two million. The others stay in a table that grows with the corpus: words with
such a rare sequence are listed, and their weights are joined, as are the counts of rare words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import in_fold, map_rows
from ringdex.session import materialize, scratch_path

ORDER = 5
MIN_SHARE = 5e-6                # contexts with this share of the training bytes are known to every task
SEQUENCE_SHARE = 5e-7           # so are sequences with this share, at most two million, if their contexts are not
END = 0x0A                      # closes a text; words hold no line feed
STEP = 512                      # bytes that one lane of a walk reads
CHUNK = 2 << 20
FREQUENT = 1e-6                 # words with this share of all tokens are known to every task


def symbols(text: bytes | None) -> bytes:
    """What the model reads: words with A-Z lowered, a space after each, and the end."""
    return b" ".join([*(text or b"").lower().split(), b"\n"])


def _pack(data: np.ndarray) -> np.ndarray:
    """Every five-byte sequence as one number."""
    s = data.astype(np.int64)
    return sum(s[k:len(s) - ORDER + 1 + k] << (8 * (ORDER - 1 - k)) for k in range(ORDER))


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): occurrences of every five-byte sequence, packed into a long; texts start after five ends."""
    def make():
        def step(_, texts):
            grams, counts = [], []
            data = b"".join([b"\n" * (ORDER - 1) + symbols(t) for t in texts])
            for at in range(0, len(data), CHUNK):
                # Sequences that run from one text into the next end in a padding byte.
                g, n = np.unique(_pack(np.frombuffer(data[at:at + CHUNK + ORDER - 1], np.uint8)), return_counts=True)
                grams.append(g)
                counts.append(n)
            return {"gram": np.concatenate(grams), "n": np.concatenate(counts)}
        return step
    rows = docs.select(F.lit(0).alias("_"), F.col(text_col))
    padding = F.col("gram").bitwiseAND(F.lit(0xFFFF)) == (END << 8 | END)
    return map_rows(rows, make, "gram long, n long").where(~padding).groupBy("gram").agg(F.sum("n").alias("n"))


class Automaton:
    """Dense arc tables of the backoff automaton: next state and log10 weight by state and kind of byte.

    Bytes that never occurred in training behave alike and share the last column.
    """

    def __init__(self, grams: dict[int, tuple[np.ndarray, np.ndarray]]):
        """grams: by context length, the packed (context, byte) sequences and their counts."""
        contexts = {0: np.zeros(1, np.int64)} | {k: np.unique(g >> 8) for k, (g, _) in grams.items() if k}
        first = dict(zip(contexts, np.cumsum([0, *map(len, contexts.values())]).tolist(), strict=False))
        self.contexts, self.first = contexts, first
        size = sum(map(len, contexts.values()))
        seen = np.unique(np.concatenate([[END, 0x20], *(g & 0xFF for g, _ in grams.values())]))
        self.column = np.full(256, len(seen), np.int64)
        self.column[seen] = np.arange(len(seen))
        weights = np.full((size, len(seen) + 1), 1 / 256)
        self.next = np.zeros(weights.shape, np.int32)
        self.start = 0
        self.sequences, self.weights = np.empty(0, np.int64), np.empty(0)  # five bytes each, sorted, and the last one's log10 weight
        for k in sorted(contexts):
            codes, at = contexts[k], first[k] + np.arange(len(contexts[k]))
            if k:  # where the failure arc of each state leads
                weights[at] = weights[first[k - 1] + np.searchsorted(contexts[k - 1], codes & ((1 << 8 * (k - 1)) - 1))]
            g, n = grams.get(k, (np.empty(0, np.int64), np.empty(0, np.int64)))
            state = np.searchsorted(codes, g >> 8)
            total, kinds = np.bincount(state, n, len(codes)), np.bincount(state, minlength=len(codes))
            weights[at] *= (kinds / np.maximum(total + kinds, 1) + (total == 0))[:, None]
            weights[first[k] + state, self.column[g & 0xFF]] += n / (total + kinds)[state]
        for k in sorted(contexts):  # the longest known context after reading each byte
            after = (contexts[k][:, None] << 8) | seen
            left = np.ones(after.shape, bool)
            rows = self.next[first[k]:first[k] + len(contexts[k]), :-1]
            for m in range(min(k + 1, ORDER - 1), 0, -1):
                if m in contexts and len(contexts[m]):
                    tail = after & ((1 << 8 * m) - 1)
                    at = np.minimum(np.searchsorted(contexts[m], tail), len(contexts[m]) - 1)
                    found = left & (contexts[m][at] == tail)
                    rows[found] = first[m] + at[found]
                    left &= ~found
        self.log = np.log10(weights).astype(np.float32)
        for _ in range(ORDER):
            self.start = int(self.next[self.start, self.column[END]])

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and number of the state in which the last byte of each five-byte sequence is read."""
        length, state = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
        for k, known in self.contexts.items():
            if k and len(known):
                tail = (grams >> 8) & ((1 << 8 * k) - 1)
                at = np.minimum(np.searchsorted(known, tail), len(known) - 1)
                found = known[at] == tail
                length[found], state[found] = k, self.first[k] + at[found]
        return length, state

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the five-byte sequences have a weight of their own, and those weights."""
        if not len(self.sequences):
            return np.zeros(len(grams), bool), np.empty(0)
        at = np.minimum(np.searchsorted(self.sequences, grams), len(self.sequences) - 1)
        found = self.sequences[at] == grams
        return found, self.weights[at[found]]

    def token_scores(self, texts: list[bytes | None]) -> np.ndarray:
        """log10 probability of every word (with its space) and end of all texts, in order."""
        return self.walk(texts)[0]

    def walk(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray, np.ndarray]:
        """token_scores, whether the weights of all bytes of a token are final, and where tokens stand.

        Weights are final in states of full length and for sequences with a weight of their own.

        The last three are a byte string and the start and end in it of every
        token with the four bytes before it.

        Texts are laid end to end and cut into lanes that are walked side by
        side. A lane first reads the few bytes before it, after which its state
        is the one that a single walk would have.
        """
        warm, kinds = ORDER - 1, self.next.shape[1]
        data = [symbols(t) for t in texts]
        joined = b"\n" * warm + b"".join(b"\n" * warm + d for d in data)
        plain = np.frombuffer(joined, np.uint8)
        lanes = -(-(len(plain) - warm) // STEP)
        flat = self.column[np.pad(plain, (0, lanes * STEP + warm - len(plain)), constant_values=END)]
        view = np.lib.stride_tricks.sliding_window_view(flat, STEP + warm)[::STEP]
        state, scores = np.full(lanes, self.start, np.int64), np.empty((STEP, lanes), np.float32)
        short, full = np.empty((STEP, lanes), bool), self.first.get(warm, 0)
        nexts, log = self.next.reshape(-1), self.log.reshape(-1)
        for i in range(STEP + warm):
            arc = state * kinds + view[:, i]
            if i >= warm:
                scores[i - warm] = log[arc]
                short[i - warm] = state < full
            state = nexts[arc].astype(np.int64)
        scores, short = scores.T.reshape(-1), short.T.reshape(-1)
        at = np.flatnonzero(short[:len(plain) - warm])
        found, weights = self.look_up(sum(plain[at + k].astype(np.int64) << (8 * (warm - k)) for k in range(ORDER)))
        scores[at[found]], short[at[found]] = weights, False
        total = np.r_[0.0, np.cumsum(scores, dtype=np.float64)]
        text_ends = np.cumsum([warm + len(d) for d in data])
        last = np.flatnonzero(plain[warm:] == 0x20)
        stops = np.sort(np.r_[last + 1, text_ends])
        starts = np.r_[0, stops[:-1]]
        starts[np.searchsorted(stops, np.r_[0, text_ends[:-1]], side="right")] += warm  # padding before a text
        shorts = np.r_[0, np.cumsum(short)]
        return total[stops] - total[starts], shorts[stops] == shorts[starts], joined, starts, stops + warm


def build_automaton(counts: DataFrame, min_share: float = MIN_SHARE) -> Automaton:
    """The automaton of the frequent contexts; at most 1 / min_share contexts of each length are fetched."""
    total, grams = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], {}
    for k in range(ORDER):
        level = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram")).agg(F.sum("n").alias("n"))
        context = F.shiftright("gram", 8)
        common = level.groupBy(context.alias("context")).agg(F.sum("n").alias("c")).where(F.col("c") >= min_share * total)
        table = level.withColumn("context", context).join(common, "context").select("gram", "n").orderBy("gram").toPandas()
        grams[k] = table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    return Automaton(grams)


def train(docs: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE) -> Automaton:
    """Count all texts and build the automaton of their frequent contexts."""
    return build_automaton(materialize(count_ngrams(docs, text_col)), min_share)


def _smooth(model: Automaton, gram: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each sequence, given all counts of the contexts that are no states."""
    length, state = model.find(gram)
    p = 10.0 ** model.log[state, model.column[gram & 0xFF]].astype(np.float64)
    for k in range(1, ORDER):
        rows = np.flatnonzero(length < k)
        kinds, kind = np.unique(gram[rows] & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        contexts, context = np.unique(kinds >> 8, return_inverse=True)
        seen = np.bincount(kind, n[rows], len(kinds))
        total = np.bincount(context, seen, len(contexts))[context][kind]
        different = np.bincount(context, seen > 0, len(contexts))[context][kind]
        p[rows] = np.where(total > 0, (seen[kind] + different * p[rows]) / np.maximum(total + different, 1), p[rows])
    return np.log10(p)


def _store(df: DataFrame, name: str) -> DataFrame:
    """Compute a large table once; its files are compressed, unlike those of a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _rare_weights(counts: DataFrame, wanted: DataFrame, shared: Broadcast) -> DataFrame:
    """(gram, weight) for the wanted sequences, whose contexts are no states of full length.

    Sequences meet by the shortest end of their context that is no state. All
    counts that bear on them have that end too, and it is rare, so that no
    group is large.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for batch in batches:
            gram, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            length = model.find(gram)[0]
            rare = length < ORDER - 1
            gram, n, length = gram[rare], n[rare], length[rare] + 1
            yield pa.RecordBatch.from_pydict({"end": length << 32 | (gram >> 8) & ((1 << 8 * length) - 1), "gram": gram, "n": n})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rest = shared.value[0], np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.c_[rest, np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], np.int64)]
            # The last group may go on in the next batch.
            cut = rest.shape[1] if batch is None else int(np.searchsorted(rest[0], rest[0, -1:]).sum())
            (_, gram, n), rest = rest[:, :cut], rest[:, cut:]
            asked = n == 0
            yield pa.RecordBatch.from_pydict({"gram": gram[asked], "weight": _smooth(model, gram, n)[asked]})
    rows = counts.select("gram", "n").unionByName(wanted.select("gram", F.lit(0).cast("long").alias("n")))
    return (rows.mapInArrow(place, "end long, gram long, n long").repartition("end").sortWithinPartitions("end")
            .mapInArrow(weigh, "gram long, weight double"))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts; every text also counts one end token, written as a line feed."""
    def make():
        def step(_, texts):
            counts = Counter(w for t in texts for w in (t or b"").lower().split())
            counts[b"\n"] = len(texts)
            return {"word": pa.array(list(counts), pa.binary()), "n": list(counts.values())}
        return step
    rows = docs.select(F.lit(0).alias("_"), F.col(text_col))
    return map_rows(rows, make, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _walk(docs: DataFrame, shared: Broadcast, total: int, scale: float) -> DataFrame:
    """Sums over the tokens of every text whose counts and weights every task knows; the others are listed.

    `seldom` has words that lack only their count, with their spelled score;
    `rare` has tokens with a byte whose weight is missing.
    """
    def make():
        walker, counts = shared.value
        first, done = TaskContext.get().partitionId() << 40, 0

        def step(ids, texts):
            nonlocal done
            words = [[*(t or b"").lower().split(), b"\n"] for t in texts]
            sizes = np.array(list(map(len, words)))
            flat = [w for row in words for w in row]
            spelled, full, data, begin, end = walker.walk(texts)
            n = np.fromiter(map(counts.get, flat, repeat(0)), np.float64, len(flat))
            known = full & (n > 0)
            rare, seldom, starts = np.flatnonzero(~full), np.flatnonzero(full & ~known), np.r_[0, np.cumsum(sizes)[:-1]]
            base = np.where(known, np.log10((n + 0.5) / scale), 0.0)
            score = np.where(known, np.log10(np.maximum((n / max(total, 1) + 10.0**spelled) / 2, 1e-300)), 0.0)
            row = np.arange(first + done, first + done + len(texts))
            done += len(texts)
            offsets, places = (np.searchsorted(at, np.r_[starts, len(flat)]) for at in (rare, seldom))
            uncounted = pa.StructArray.from_arrays([pa.array([flat[i] for i in seldom.tolist()], pa.binary()),
                                                    pa.array(spelled[seldom], pa.float64())], ["word", "spelled"])
            listed = pa.array([data[a:b] for a, b in zip(begin[rare].tolist(), end[rare].tolist(), strict=True)], pa.binary())
            return {"row": row, "doc_id": ids, "n_tokens": sizes, "n_known": np.add.reduceat(known.astype(np.int64), starts),
                    "base": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts),
                    "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed),
                    "seldom": pa.ListArray.from_arrays(pa.array(places, pa.int32()), uncounted)}
        return step
    return map_rows(docs, make, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<binary>, "
                    "seldom array<struct<word:binary,spelled:double>>")


def _spell(tokens: DataFrame, shared: Broadcast) -> DataFrame:
    """Per listed token: a number, the score of the bytes whose weights are final, and the sequences of the others."""
    def make():
        model = shared.value[0]
        done = TaskContext.get().partitionId() << 40

        def step(_, tokens):
            nonlocal done
            number = np.arange(done, done + len(tokens))
            done += len(tokens)
            sizes = np.array(list(map(len, tokens)))
            owner = np.repeat(np.arange(len(tokens)), sizes - (ORDER - 1))
            gram = _pack(np.frombuffer(b"".join(tokens), np.uint8))[np.arange(len(owner)) + (ORDER - 1) * owner]
            length, state = model.find(gram)
            rare = length < ORDER - 1
            known = np.where(rare, 0.0, model.log[state, model.column[gram & 0xFF]])
            at = np.flatnonzero(rare)
            found, weights = model.look_up(gram[at])
            known[at[found]], rare[at[found]] = weights, False
            offsets = np.searchsorted(owner[rare], np.arange(len(tokens) + 1))
            return {"number": number, "token": pa.array(tokens, pa.binary()), "spelled": np.bincount(owner, known, len(tokens)),
                    "grams": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(gram[rare]))}
        return step
    return map_rows(tokens.select(F.lit(0).alias("_"), "token"), make, "number long, token binary, spelled double, grams array<long>")


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                    min_share: float = MIN_SHARE) -> DataFrame:
    """Learn from the rows where `training` holds, score all rows.

    Per row: doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under word counts
    with one half added) and score (that of the n-gram model). Null texts count
    as empty; without training rows both models are uniform. Words that make up
    a millionth of the corpus or more (so at most a million) and contexts with
    a share of `min_share` are looked up in each task, as are common sequences. The counts of all others
    are joined; `min_share` does not change the scores.
    """
    learned = docs.where(training)
    counts = _store(count_words(learned, text_col), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + 0.5 * (kinds + 1)
    table = counts.where(F.col("n") >= FREQUENT * total).toPandas()
    frequent = dict(zip(map(bytes, table["word"]), table["n"].tolist(), strict=True))
    grams = _store(count_ngrams(learned, text_col), "sequence-counts")
    context, model = docs.sparkSession.sparkContext, build_automaton(grams, min_share)
    common = grams.where(F.col("n") >= SEQUENCE_SHARE * grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    table = _rare_weights(grams, common, context.broadcast((model, frequent))).orderBy("gram").toPandas()
    model.sequences, model.weights = table["gram"].to_numpy(np.int64), table["weight"].to_numpy(np.float64)
    shared = context.broadcast((model, frequent))
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    scored = _store(_walk(slim, shared, total, scale), "scored-texts")
    listed = scored.select("row", F.explode("rare").alias("token"))
    tokens = _store(_spell(listed.select("token").distinct(), shared), "listed-tokens")
    wanted = tokens.select("number", F.explode("grams").alias("gram"))
    weights = _store(_rare_weights(grams, wanted.select("gram").distinct(), shared), "sequence-weights")
    joined = wanted.join(weights, "gram").groupBy("number").agg(F.sum("weight").alias("weight"))
    word = F.expr(f"IF(octet_length(token) = {ORDER}, X'0A', substring(token, {ORDER}, octet_length(token) - {ORDER}))")
    spelled = F.col("spelled") + F.coalesce("weight", F.lit(0.0))

    def valued(words: DataFrame, *keys: str) -> DataFrame:
        """The scores of words, from their counts and spelled scores."""
        mean = F.log10((F.col("n") / F.lit(max(total, 1)) + F.pow(F.lit(10.0), F.col("spelled"))) / 2)
        return words.join(counts, "word", "left").select(
            *keys, "n", F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(scale)).alias("one_base"),
            F.when(F.col("n") > 0, mean).otherwise(F.col("spelled") - F.log10(F.lit(2.0))).alias("one_score"))

    by_token = valued(tokens.drop("grams").join(joined, "number", "left").select("token", word.alias("word"), spelled.alias("spelled")), "token")
    single = valued(scored.select("row", F.inline("seldom")), "row")
    rare = listed.join(by_token, "token").drop("token").unionByName(single).groupBy("row").agg(
        F.sum("one_base").alias("rare_base"), F.sum("one_score").alias("rare_score"), F.count("n").alias("rare_known"))
    return (scored.drop("rare", "seldom").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def held_out_scores(docs: DataFrame, fold: int = 1, folds: int = 5) -> DataFrame:
    """Score all documents after learning from those outside one fold; adds held_out."""
    scored = score_documents(docs, ~in_fold("doc_id", fold, folds))
    return scored.select("doc_id", in_fold("doc_id", fold, folds).alias("held_out"), *scored.columns[1:])
