"""Word-piece token counts by greedy longest match, without building the pieces.

The vocabulary is a trie with failure links. Each node knows where matching goes
on when the next letter does not fit, and how many tokens are finished on the
way there, so a word's count comes from one pass over its letters.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import Memo, map_rows

WORD_START = "▁"
MEMO_WORDS = 300_000


def load_pieces(path: str) -> list[str]:
    """Text pieces of a SentencePiece model file, without control and byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the tokens of words.

    Pieces that open a word start with U+2581. A character that no piece covers
    counts one token per UTF-8 byte.
    """

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        weight = [0]
        chars = {c: len(c.encode("utf-8", "replace")) for p in pieces for c in p}
        for piece, tokens in [*((c, n) for c, n in chars.items()), *((p, 1) for p in pieces if p)]:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    weight.append(0)
                node = self.next[node][c]
            weight[node] = tokens
        self.fail, self.done = [0] * len(weight), weight
        queue = deque((0, c, v) for c, v in self.next[0].items())
        while queue:
            parent, c, node = queue.popleft()
            if not weight[node]:
                # The parent's match ends first; then the rest is matched as far as c fits.
                done, at = self.done[parent], self.fail[parent]
                while c not in self.next[at]:
                    done += self.done[at]
                    at = self.fail[at]
                self.done[node], self.fail[node] = done, self.next[at][c]
            queue.extend((node, d, v) for d, v in self.next[node].items())

    def count(self, text: str) -> int:
        node, total = 0, 0
        for c in text:
            while c not in self.next[node] and node:
                total += self.done[node]
                node = self.fail[node]
            if c in self.next[node]:
                node = self.next[node][c]
            else:
                total += len(c.encode("utf-8", "replace"))
        while node:
            total += self.done[node]
            node = self.fail[node]
        return total

    def count_word(self, word: bytes) -> int:
        return self.count(WORD_START + word.decode("utf-8", "replace"))


_COUNTERS: dict[str, Memo] = {}  # kept between the tasks of one Python worker


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) per row; words are split at ASCII white space, null texts have none.

    `model` is a SentencePiece model file, whose pieces serve as the vocabulary.
    """
    def make():
        if model not in _COUNTERS:
            _COUNTERS[model] = Memo(PieceCounter(load_pieces(model)).count_word, MEMO_WORDS)
        count = _COUNTERS[model].__getitem__

        def step(ids, texts):
            words = [(t or b"").split() for t in texts]
            return {"doc_id": ids, "n_words": np.array([len(w) for w in words], np.int64),
                    "n_tokens": np.array([sum(map(count, w)) for w in words], np.int64)}
        return step
    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), make,
                    "doc_id long, n_words long, n_tokens long")
