"""SentencePiece encoding and decoding with a streaming Viterbi search.

A text is a lattice of vocabulary pieces. Each character boundary keeps the path
that ends there: the last piece and a pointer to the boundary before it. Two
pieces may stand side by side only if the model's merges leave them apart, which
makes the surviving path at every boundary the model's own segmentation of the
text so far. Only boundaries within the longest piece's reach can still be
extended. Whenever the paths of all of them run through one common boundary, the
ids up to it are final and are written out, so memory does not grow with the
text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import Memo, map_rows

SPACE_MARK = "▁"
MEMO = 100_000
WORD = re.compile(" +[^ \n]*|\n+|[^ \n]+")
# The same, but "word," is two parts: for models without a piece that joins a letter to a comma or full stop.
WORD_OR_MARK = re.compile(r" *[^ \n.,]*[a-zß-ÿ](?=[.,])| +[^ \n]*|\n+|[^ \n]+")


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.bytes_of = [b"" if model.is_control(i) or model.is_unknown(i) else
                         bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                         model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in size]
        self.byte_id = {self.bytes_of[i][0]: i for i in size if model.is_byte(i)}
        text = [i for i in size if self.bytes_of[i] and not model.is_byte(i) and not model.is_unused(i)]
        self.id_of = {model.id_to_piece(i): i for i in text}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in text}
        self.longest = max(map(len, self.id_of))
        self.starts = {piece[:n] for piece in self.id_of for n in range(1, len(piece) + 1)}
        self.whole = Memo(lambda piece: self._merge(piece) == [piece], MEMO)
        self.edges = Memo(self._edges, MEMO)
        self.apart = Memo(self._stay_apart, MEMO)
        self.words = Memo(self._encode_word, MEMO)
        self.split = (WORD if any(re.search("[a-zß-ÿ][.,]", p) for p in self.id_of) else WORD_OR_MARK).findall

    def _merge(self, text: str) -> list[str]:
        """Merge a few characters by the model's rule: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list, list]:
        """Parts that stand at the left and right end while the piece is merged, each with the score that ends it."""
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            i = scores.index(max(scores))
            if i == 0:
                left.append((parts[0], scores[i]))
            if i == len(parts) - 2:
                right.append((parts[-1], scores[i]))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (piece, -np.inf)], [*right, (piece, -np.inf)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves these two pieces as they are."""
        score = self.score
        for x, x_ends in self.edges[pair[0]][1]:
            for y, y_ends in self.edges[pair[1]][0]:
                if x + y in score and score[x + y] >= max(x_ends, y_ends):  # they may join first: try it
                    return self._merge(pair[0] + pair[1]) == [*pair]
        return True

    def stream(self, text: str):
        """Yield the ids of a text whose spaces are already marked, as soon as they are final."""
        def ids_between(node, stop):
            found = []
            while node is not stop:
                found.append(node[1])
                node = node[2]
            for piece in reversed(found):
                yield from ([self.id_of[piece]] if piece in self.id_of else [self.byte_id[b] for b in piece.encode()])

        base = (0, None, None)  # boundary, piece that ends there, node before it
        window, size = {0: base}, len(text)
        known, starts, whole, apart = self.id_of, self.starts, self.whole, self.apart
        for start in range(size):
            before = window.get(start)
            if before is not None:
                left = before[1] if before[1] in known else None
                if text[start] not in known:  # no piece holds it: it stands alone, as bytes
                    window[start + 1] = (start + 1, text[start], before)
                for end in range(start + 1, min(size, start + self.longest) + 1):
                    piece = text[start:end]
                    if piece not in starts:
                        break
                    if piece in known and end not in window and whole[piece] and (left is None or apart[left, piece]):
                        window[end] = (end, piece, before)
            end = start + 1
            if end % (4 * self.longest) == 0:
                window = {at: node for at, node in window.items() if at >= end}  # no piece starts before
                ends = {n[0]: n for n in window.values()}
                while len(ends) > 1:  # walk the furthest path back until all have met
                    last = ends.pop(max(ends))
                    if last[2] is not None:
                        ends[last[2][0]] = last[2]
                (meet,) = ends.values()
                yield from ids_between(meet, base)
                base = meet
        yield from ids_between(window[size], base)

    def _encode_word(self, word: str) -> bytes:
        first, *rest = (self.stream(part.replace(" ", SPACE_MARK)) for part in word.split(SPACE_MARK))
        mark = [self.byte_id[b] for b in SPACE_MARK.encode()]
        return np.fromiter((*first, *(i for part in rest for i in (*mark, *part))), "<i4").tobytes()

    def pack(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers.

        No piece joins a letter to a space or line feed after it, so all paths meet
        at the ends of words, and each word is searched once.
        """
        words = self.words
        return b"".join([words[w] if len(w) < 100 else self._encode_word(w) for w in self.split(" " + text)]) if text else b""

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.pack(text), "<i4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:]


_MODELS: dict[str, PieceModel] = {}  # kept between the tasks of one Python worker


def _model(path: str) -> PieceModel:
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) per row. A null or empty text has no ids.

    Ids equal those of the SentencePiece library, but for a literal U+2581 in a
    text: the library reads it as a space, here its bytes are written, so that
    decoding restores it.
    """
    def make():
        run = _model(model).pack

        def step(ids, texts):
            found = [run((t or b"").decode("utf-8", "replace")) for t in texts]
            return {"doc_id": ids, "ids": _lists(found)}
        return step
    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), make,
                    "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Add text: what the ids in `ids_col` spell. Null ids give a null text."""
    @F.pandas_udf("string")
    def spell(ids):
        run = _model(model).decode
        return ids.map(lambda x: None if x is None else run(x.tolist()).decode("utf-8", "replace"))
    return encoded.withColumn("text", spell(ids_col))


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids, and text as decoded from the ids (empty for a null text), in one pass."""
    def make():
        pieces = _model(model)

        def step(ids, texts):
            found = [pieces.pack((t or b"").decode("utf-8", "replace")) for t in texts]
            spelled = [pieces.decode(np.frombuffer(p, "<i4").tolist()).decode("utf-8", "replace") for p in found]
            return {"doc_id": ids, "n_tokens": [len(p) // 4 for p in found], "ids": _lists(found), "text": spelled}
        return step
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, n_tokens long, ids array<int>, text string")
