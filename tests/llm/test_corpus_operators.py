"""Corpus operators against plain Python versions, on small tables made up for these tests."""

import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringdex.llm import (decontaminate, language, language_model, pieces, quality, repeats, sharding, simhash,
                         token_counts, token_files)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES, BPE = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, gram string, row int"
rng = random.Random(5)
STEMS = ["river", "of", "the", "Stone", "délta", "and", "ünder", "light,", "marks", "a", "zwölf.\n", "north"]


def prose(n):
    return " ".join(rng.choice(STEMS) + rng.choice(["", "", "s", str(rng.randint(0, 99))]) for _ in range(n))


SHARED = prose(120)
TEXTS = [prose(rng.randint(0, 90)) + (SHARED[rng.randint(0, 300):] if i % 3 == 0 else "") for i in range(60)]
TEXTS += [TEXTS[0], TEXTS[0], TEXTS[1] + "!", None, None, "", "  \n\t ", "x", "é" * 900, "ab" * 1500, "a b\x00c  d ",
          "▁ <s> <|endoftext|>", SHARED * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, None, "f", "g", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def plain(text):
    return (text or "").encode()


OPERATORS = {
    "shards": sharding.assign_shards,
    "pieces": lambda d: pieces.encode_and_decode(d, PIECES),
    "scores": language_model.held_out_scores,
    "repeats": repeats.repeat_report,
    "token files": lambda d: token_files.round_trip(d, BPE),
    "near duplicates": simhash.near_duplicates,
    "benchmark": lambda d: decontaminate.contaminated(d, d.selectExpr("doc_id AS item_id", "text")),
    "quality": quality.quality_report,
    "token counts": lambda d: token_counts.count_tokens(d, PIECES),
    "language": language.held_out_predictions,
    "kept after quality rules": quality.keep_good,
    "kept of each group": simhash.keep_first,
    "without repeats": repeats.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", ["shards", "pieces", "scores", "repeats", "token files", "near duplicates", "quality",
                                  "token counts", "language"])
def test_repeated_rows_and_missing_ids_stay(spark, name):
    rows = [(1, "one two three", "en"), (1, "one two three", "en"), (None, "four", None), (None, None, None)]
    found = OPERATORS[name](spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1, 1]


@pytest.mark.parametrize("total", [1, 2, 3, 17, 256, 1000])
def test_permutation_covers_all_numbers(total):
    assert sorted(sharding.permute(np.arange(total), total, 9)) == list(range(total))


def test_shards_are_even_and_computable(docs):
    found = by_id(sharding.assign_shards(docs))
    sizes = Counter(r.shard for r in found.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found.values() if r.shard == shard) == list(range(n))
    for i, r in found.items():
        place = int(sharding.permute(np.array([r.row_number]), len(TEXTS), 20240229)[0])
        assert (r.shard, r.slot) == (place % 8, place // 8)
        assert (r.size, r.text_crc32) == (len(plain(TEXTS[i])) + 1, zlib.crc32(plain(TEXTS[i])))


def test_pieces_equal_the_library_and_round_trip(docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for i, r in by_id(pieces.encode_and_decode(docs, PIECES)).items():
        text = TEXTS[i] or ""
        assert r.text == text
        if "▁" not in text:
            assert r.ids == library.encode(text)


def test_a_long_word_is_encoded_as_it_streams():
    import sentencepiece
    word = "".join(rng.choice("abcdetion") for _ in range(3000))
    model = pieces.PieceModel(PIECES)
    stream = model.stream("▁" + word)
    assert next(stream) and model.encode(word) == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(word)


def test_language_model(docs):
    found = by_id(language_model.held_out_scores(docs))
    words = {i: [*plain(t).lower().split(), b"\n"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[i])
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(w in counts for w in words[i]), total)
        assert r.score < 0


def test_automaton_walk_and_probabilities(docs):
    model = language_model.train(docs)
    after_any_state = (10.0 ** model.log[:, :-1]).sum(axis=1) + (257 - model.log.shape[1]) * 10.0 ** model.log[:, -1]
    assert np.allclose(after_any_state, 1, atol=1e-4)
    want = []
    for text in map(plain, TEXTS):
        state, total = model.start, 0.0
        for byte in language_model.symbols(text):
            column = model.column[byte]
            total, state = total + float(model.log[state, column]), model.next[state, column]
            if byte in b" \n":
                want.append(total)
                total = 0.0
    assert np.allclose(model.token_scores([plain(t) for t in TEXTS]), want, atol=1e-3)


@pytest.mark.parametrize("options", [{}, {"min_share": 0.003}, {"min_share": 0.2}])
def test_rare_contexts_count_as_much_as_they_occur(spark, options):
    # Made-up text: 600,000 bytes of a few words, and words that occur once or twice.
    texts = [" ".join(rng.choice(STEMS) for _ in range(1200)) + f" qu{i % 70}ix" for i in range(100)] + ["Xylo qu7ix zq", "", "of the qu99ix"]
    texts = [plain(t) for t in texts]
    grams, words = Counter(), Counter()
    for t in texts:
        s = b"\n" * 4 + language_model.symbols(t)
        grams.update(s[i - k:i + 1] for i in range(4, len(s)) if s[i - 1:i + 1] != b"\n\n" for k in range(5))
        words.update([*t.lower().split(), b"\n"])
    after = {}
    for g, n in grams.items():
        after.setdefault(g[:-1], []).append(n)

    def probability(context, byte):
        shorter = probability(context[1:], byte) if context else 1 / 256
        seen = after.get(context, [])
        return (grams[context + byte] + len(seen) * shorter) / (sum(seen) + len(seen)) if seen else shorter
    rows = [(i, t.decode()) for i, t in enumerate(texts)]
    found = by_id(language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True), **options))
    for i in range(97, len(texts)):
        s, want, spelled = b"\n" * 4 + language_model.symbols(texts[i]), 0.0, 1.0
        tokens = iter([*texts[i].lower().split(), b"\n"])
        for at in range(4, len(s)):
            spelled *= probability(s[at - 4:at], s[at:at + 1])
            if s[at] in b" \n":
                want += math.log10((words[next(tokens)] / words.total() + spelled) / 2)
                spelled = 1.0
        assert found[i].score == pytest.approx(want, rel=1e-5), i


def repeats_by_counting(texts):
    counts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        yield len(t), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("largest_group", [1000, 2])
def test_repeats(docs, monkeypatch, largest_group):
    monkeypatch.setattr(repeats, "GROUP_PIECES", largest_group)
    found = by_id(repeats.repeat_report(docs))
    for i, want in enumerate(repeats_by_counting([plain(t) for t in TEXTS])):
        assert tuple(found[i])[1:] == want, i


@pytest.mark.parametrize("largest_group", [1000, 2])
def test_pipeline_cuts_every_repeated_passage_of_over_50_words(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeats, "GROUP_PIECES", largest_group)

    def words(n, letters):
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(letters)) for _ in range(n))
    short, usual, few = words(51, 1), words(51, 5), words(50, 7)
    # Made-up texts; marks around the passages end the match there.
    texts = [f"{words(30, 6)} {i}<{p}>{i} {words(30, 6)}" for p in (short, usual, few) for i in range(3)]
    rows = [(i, t, len(t)) for i, t in enumerate(texts)]
    found = by_id(corpus_pipeline.repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), ""))
    for i, text in enumerate(texts):
        passage = [short, usual, few][i // 3]
        assert (passage in found[i].text) == (passage == few)
        assert found[i].text == (text if passage == few else text.replace(f"<{passage}>", "")) and found[i].n_chars == len(found[i].text)


def test_longest_matches():
    for _ in range(100):
        s = [rng.randint(0, 2) for _ in range(rng.randint(2, 40))]

        def match(i, j, s=s):
            n = 0
            while max(i, j) + n < len(s) and s[i + n] == s[j + n]:
                n += 1
            return n
        want = [max(match(i, j) for j in range(len(s)) if j != i) for i in range(len(s))]
        assert repeats.longest_matches(np.array(s)).tolist() == want


def test_token_files(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BPE)
    found, start = by_id(token_files.round_trip(docs, BPE)), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_file_reads_one_document_and_notices_damage():
    stream = io.BytesIO()
    token_files.write_file(stream, [(3, np.arange(5, dtype="<u4").tobytes()), (8, b""), (9, np.arange(90, dtype="<u4").tobytes())])
    file = token_files.TokenFile(stream)
    assert file.find(9).tolist() == list(range(90)) and file.find(8).tolist() == []
    with pytest.raises(KeyError):
        file.find(4)
    file.table = file.table.copy()
    file.table["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        file.read(0)


@pytest.mark.parametrize("tile_rows", [2048, 4])
def test_near_duplicate_links(spark, tile_rows):
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)} | {0, 7}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = {(r.a % 2**64, r.b % 2**64) for r in simhash.close_links(spark.createDataFrame(signed, "fp long"), 3, tile_rows).collect()}
    close = {(a, b) for a, b in combinations(sorted(prints), 2) if (a ^ b).bit_count() <= 3}

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert all((a ^ b).bit_count() <= 3 for a, b in links) and groups(links) == groups(close)


def test_rows_are_dropped_by_text_not_by_id(spark):
    a, b, c = prose(60), prose(60), " ".join(f"word{i}" for i in range(30))
    schema = "doc_id long, text string"
    kept = simhash.keep_first(spark.createDataFrame([(1, a), (5, a), (5, b), (7, b), (None, a)], schema)).collect()
    assert {tuple(r) for r in kept} == {(1, a), (5, b), (None, a)} and len(kept) == 3
    clean = decontaminate.drop_contaminated(spark.createDataFrame([(1, a), (1, c), (None, c), (None, b), (2, None)], schema),
                                            spark.createDataFrame([(9, c)], "item_id long, text string")).collect()
    assert {tuple(r) for r in clean} == {(1, a), (None, b), (2, None)} and len(clean) == 3


def test_fingerprint_bits():
    import xxhash
    words = plain(TEXTS[2]).lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(plain(TEXTS[2])) == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_masks_survive_any_two_changed_words():
    for changed in combinations(range(decontaminate.WINDOW), decontaminate.CHANGED):
        assert any(all(at + m not in changed for m in mask) for mask in decontaminate.MASKS
                   for at in range(decontaminate.WINDOW - mask[-1]))


def test_benchmark_passages(spark):
    item = [f"word{i}" for i in range(30)]
    swapped = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = [(1, prose(40) + " " + " ".join(item).upper() + "."), (2, " ".join(swapped)), (3, " ".join(item[:12])),
            (4, prose(200)), (5, " ".join(w if i % 4 else "other" for i, w in enumerate(item)))]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(9, " ".join(item)), (8, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 9), (2, 9)]


def test_quality_counts(docs):
    for i, r in by_id(quality.quality_report(docs)).items():
        text = TEXTS[i] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_unnatural_text(spark):
    good = [(i, " ".join(rng.choice(["the", "of", "and", "house", "water", "green", "to", "in"]) + rng.choice(["", "", "x"])
                         for _ in range(80)) + f" {i}.", "en") for i in range(30)]
    bad = [(100, " ".join(f"{rng.choice(['q', 'zz', 'k'])}{i}### $$$ %%%" for i in range(60)), "en")]
    found = by_id(quality.quality_report(spark.createDataFrame(good + bad, "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r.kept and not r.base_failed] == [100]


def test_quality_learns_every_language_and_measures_its_distance(spark):
    stems = {"aa": ["kalo", "mira", "tovu", "sela", "Ni"], "bb": ["brisk", "thorn", "fjeld", "grump", "of"]}
    texts = [(i, " ".join(rng.choice(stems[lang]) + rng.choice(["", "", str(i)]) for _ in range(70)), lang)
             for i in range(24) for lang in [("aa", "bb")[i % 2]]] + [(90, "kalo " * 9, "aa"), (91, "zzz", "cc")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    references = quality.learn_references(docs)
    assert set(references.shares) == {"aa", "bb"} and {"kalo", "ni", "thorn", "of"} <= set(references.words)

    def histograms(text):
        words = [w.lower() for w in text.split()]
        common = [words.count(w) for w in references.words]
        kinds = [sum(map(test, text)) for test in (str.islower, str.isspace, str.isupper, str.isdigit)]
        return {"classes": [*kinds, 0, 0, len(text) - sum(kinds)], "common": [*common, len(words) - sum(common)]}

    def distance(p, q):
        p = [x / sum(p) for x in p]
        mean = [(x + y) / 2 for x, y in zip(p, q, strict=True)]
        return math.sqrt(max(0, sum(x * math.log2(x / m) for side in (p, q) for x, m in zip(side, mean, strict=True) if x) / 2))

    for i, r in by_id(quality.quality_report(docs)).items():
        own = histograms(dict((n, t) for n, t, _ in texts)[i])
        if i >= 90:
            assert r.class_distance is r.word_distance is None
            continue
        want = {k: min(distance(own[k], ref[k]) for ref in references.shares.values()) for k in own}
        assert (r.class_distance, r.word_distance) == pytest.approx((want["classes"], want["common"]), abs=1e-6)
        assert r.kept == (not r.base_failed and sum(want.values()) / 2 <= quality.MAX_DISTANCE)


def test_quality_references_count_every_labelled_document(spark):
    # Every other text holds one word, the rest another; each third one is in capitals.
    text = "repeat(IF(id % 3 = 0, upper(word), word), 60)"
    docs = spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 'kalo ', 'mira ') AS word").selectExpr("id AS doc_id", f"{text} AS text", "'aa' AS lang")
    references = quality.learn_references(docs)
    assert references.words == ["kalo", "mira"]
    assert references.shares["aa"]["common"] == pytest.approx([0.5, 0.5, 0], abs=1e-9)
    assert references.shares["aa"]["classes"][:3] == pytest.approx([0.8 * 2 / 3, 0.2, 0.8 / 3], abs=1e-9)


def test_filters_leave_clashing_columns_alone(docs):
    clashing = ["_q", "_id", "_text", "_found", "_r", "_key", "_bytes", "_sha", "_change", "_group", "row", "place", "words", "a.b"]
    plain_docs = docs.select("doc_id", "text", "lang", "n_chars")
    more = plain_docs.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in clashing))
    benchmark = docs.where("doc_id < 3").selectExpr("doc_id AS item_id", "text")
    for keep in (quality.keep_good, simhash.keep_first, repeats.without_repeats, lambda d: decontaminate.drop_contaminated(d, benchmark)):
        kept, want = keep(more), keep(plain_docs)
        assert kept.columns == more.columns
        rows = kept.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in clashing)
        assert Counter(r[:4] for r in rows) == Counter(map(tuple, want.collect()))


def test_token_counts_equal_greedy_search(docs):
    vocabulary = token_counts.load_pieces(PIECES)
    known, longest = set(vocabulary), max(map(len, vocabulary))

    def greedy(word):
        at = n = 0
        while at < len(word):
            size = next((k for k in range(longest, 0, -1) if at + k <= len(word) and word[at:at + k] in known), 0)
            n, at = n + (1 if size else len(word[at].encode())), at + (size or 1)
        return n
    for i, r in by_id(token_counts.count_tokens(docs, PIECES)).items():
        words = [w.decode() for w in plain(TEXTS[i]).split()]
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy("▁" + w) for w in words))


def test_language_accuracy_on_held_out_rows(spark):
    stems = {"aa": ["kalo", "mira", "tovu", "sela"], "bb": ["brisk", "thorn", "fjeld", "grump"]}
    rows = [(i, " ".join(rng.choice(stems[lang]) for _ in range(30)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    rows += [(500, "123 !", "aa"), (501, None, "bb")]
    found = by_id(language.held_out_predictions(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[:120])
    assert found[500].lang_pred == found[501].lang_pred == "und"
