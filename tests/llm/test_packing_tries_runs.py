"""Packing, prefix tries and periodic runs against plain Python versions, on rows made up for these tests."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from ringdex.llm import packing, periodic_runs, prefix_trie

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
rng = random.Random(11)


def trie_by_hand(turns, ids=()):
    """Nodes of {conv_id: [(role, text), ...]} as build_trie gives them."""
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted({*turns, *ids}):
        rows = tuple(turns.get(conv, ()))
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(conv)
            if depth:
                children[rows[:depth - 1]].add(rows[:depth])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)
    out = set()
    for node, convs in members.items():
        tree = list(below(node))
        whole = ",".join(str(c) for c in convs if len(turns.get(c, ())) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
                 sum(not children[n] for n in tree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n),
                 sha256(whole.encode()).hexdigest()))
    return out


def made_up_turns():
    """Invented chats: many share openings, some are copies, one is very long, turns and roles may be missing."""
    turns = {}
    for conv in range(60):
        base = turns.get(rng.randrange(conv), []) if conv and rng.random() < 0.7 else []
        turns[conv * 3] = base[:rng.randint(0, 40)] + [
            (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "héllo", "no 🙂"])) for _ in range(rng.randint(1, 25))]
    turns[1] = [("user", str(i % 7)) for i in range(150)]
    turns[2] = turns[1][:90] + [("user", "end")]
    return turns


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND", 8)
    monkeypatch.setattr(prefix_trie, "PIECE", 16)
    turns = made_up_turns()
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*turns, -5, 1000]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.build_trie(prefix_trie.number_turns(table), ids).collect()]
    want = trie_by_hand(turns, [-5, 1000])
    assert len(found) == len(want) and set(found) == want


def test_trie_of_ties_and_of_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 5, "b", "x"), (1, 5, "a", "y"), (1, 5, "a", "y"), (2, None, "a", "y"), (2, 0, "a", "y"), (2, 1, "b", "x")]
    nodes = prefix_trie.build_trie(prefix_trie.number_turns(spark.createDataFrame(rows, schema))).collect()
    assert sorted((n.conv_id, n.depth, n.n_convs) for n in nodes) == [(1, d, 2) for d in range(4)]
    assert prefix_trie.build_trie(prefix_trie.number_turns(spark.createDataFrame([], schema))).collect() == []


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words():
    kinds, words = rng.choice([1, 2, 3, 5, 1000]), []
    for _ in range(rng.randint(1, 6)):
        period = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 8, 15, 16, 17, 31, 32, 33, 64, 100]))]
        length = int(len(period) * rng.choice([0.5, 1, 3, 3.2, 5])) + rng.randint(0, 24)
        words += (period * (length // len(period) + 1))[:length]
    return words


def test_runs_equal_brute_force():
    for _ in range(400):
        words = repetitive_words()
        assert periodic_runs.find_runs(np.array(words, np.int64)) == runs_by_hand(words), words


def test_blocks_return_where_all_words_are_equal():
    words = np.array([rng.randrange(3) for _ in range(700)])
    found = periodic_runs.returns(words, 8, 16, 32)
    for block in range(len(words) // 8):
        part = words[8 * block:8 * block + 8]
        assert found[block].tolist() == [part.tolist() == words[8 * block + d:8 * block + d + 8].tolist() for d in range(16, 32)]


def test_collapsed_texts(spark):
    texts = [" ".join(f"w{x}" for x in repetitive_words()) for _ in range(60)] + [None, "", " \n", "a " * 23, "a\x0b" * 24, "a " * 30_000]
    rows = [(i, t, "r") for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    for row in periodic_runs.collapse(docs).collect():
        words = (rows[row.doc_id][1] or "").split()
        runs = runs_by_hand(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(report) == len(rows)
    for i, (_, text, _) in enumerate(rows[:60]):
        runs, row = runs_by_hand(text.split()), report[i]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_packed_sequences_hold_every_id_once(spark):
    stems = ["river", " of", " the", "\n\n", " délta", "<|endoftext|>", " ½", "  ", " 12", "'s"]
    texts = ["".join(rng.choices(stems, k=rng.choice([0, 1, 30, 400, 900]))) for _ in range(700)] + [None, "", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(2)
    tokenizer, pieces, sequences = Tokenizer.from_file(BPE), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, BPE).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want, found = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], []
        for start, ids, total in sorted(pieces[i]):
            assert start == len(found) and ids and total == len(want)
            found += ids
        assert found == want
    total = 0
    for rows in sequences.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= 1024
        total += end
    assert len(sequences) * 1024 - total < 5 * 1024
    assert packing.pack(docs.limit(0), BPE).collect() == []


def test_windows_come_out_nearly_equal():
    sizes = np.array([rng.randint(1, 1023) for _ in range(1000)])
    loads = np.bincount(packing.spread(sizes, 500), sizes)
    assert len(packing.fill_windows([600] * 100, 1024)) <= 60  # two of them never fit together
    assert len(loads) == 500 and loads.max() - loads.min() < 100
    assert packing.spread(np.array([5, 4, 3]), 8).tolist() == [0, 1, 2]


def test_only_whole_repeated_passages_are_cut(spark):
    from ringdex.llm import repeats
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    passage, mixed = words[:60], words[100:170]
    texts = [words[200:230] + passage + words[230:240], words[240:260] + passage, words[260:280] + mixed + words[280:290],
             words[290:300] + mixed[:45] + words[300:310], words[310:320] + mixed[25:] + words[320:330], words[330:340] + passage[:50]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in repeats.without_repeats(docs, window=101, least_words=51).collect()}
    assert left == {0: words[200:240], 1: words[240:260], **{i: texts[i] for i in (2, 3, 4, 5)}}


def test_pieces_decode_from_their_ids(spark):
    from ringdex.llm import pieces
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["river of délta\n ▁x", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in pieces.decode(pieces.encode(docs, model), model).collect()} == {0: texts[0], 1: "", 2: ""}
