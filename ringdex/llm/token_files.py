"""Token-id files made of independent zstandard frames.

A file holds the documents of one id range, ascending: one frame per document
with its ids as little-endian unsigned 32-bit integers, then a skippable frame
with the document ids, then the seek table of the public seekable zstandard
format (compressed size, plain size and checksum of each frame; the checksum is
the low half of XXH64 over the plain bytes). A reader fetches the table from the
file's end and then decompresses only the documents it wants; any zstandard
tool can unpack the whole file.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdex.llm.text import Memo, steps
from ringdex.session import materialize, scratch_path

SKIPPABLE, TABLE, FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -2**63  # stands for a null document id in a file
MEMO_WORDS = 300_000
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _unlike_letters() -> str:
    """Characters that Python's \\w and \\s class otherwise than the tokenizer does, as a pattern.

    These are the numerals that are no digits, the unassigned code points, and
    four control characters.
    """
    odd = np.array([unicodedata.category(chr(c)) in ("No", "Nl", "Cn") for c in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(np.r_[False, odd, False])).reshape(-1, 2).tolist()
    return "[\\x1c-\\x1f" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in edges) + "]"


class WordEncoder:
    """Encodes texts with a byte-level BPE file, each distinct word once.

    Texts are split as the tokenizer splits them, and each word goes through the
    tokenizer's model once. Texts with special tokens, or with characters that the
    split could class otherwise, go through the tokenizer whole.
    """

    USUAL = re.compile("[^\\x1c-\\x1f\xb2\xb3\xb9\xbc-\xbe\u0378-\u1fff\u2070-\U0010ffff]*")  # surely classed alike
    WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unlike = re.compile(_unlike_letters()).search
        # The model reads bytes as letters: printable Latin-1 ones as they are, the others from U+0100 on.
        letters, plain = sorted(pre_tokenizers.ByteLevel.alphabet()), {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter([c for c in letters if ord(c) > 255])
        self.letters = {b: chr(b) if b in plain else next(others) for b in range(256)}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.memo = Memo(self._encode_word, MEMO_WORDS)

    def _encode_word(self, word: str) -> bytes:
        found = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.packed[t.id] for t in found])

    def _splits_alike(self, text: str) -> bool:
        return not any(s in text for s in self.special) and (
            self.USUAL.fullmatch(text) is not None or self.unlike(text) is None)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        words, look_up, packed = self.WORD.findall, self.memo.__getitem__, self.packed
        return [b"".join(map(look_up, words(t))) if self._splits_alike(t) else
                b"".join([packed[i] for i in self.tokenizer.encode(t, add_special_tokens=False).ids]) for t in texts]


_ENCODERS: dict[str, WordEncoder] = {}  # kept between the tasks of one Python worker


def encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_file(stream, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, id bytes) in the given order; returns the numbers of documents and of ids."""
    packer, entries, names, total = zstandard.ZstdCompressor(level=3), [], [], 0
    for name, plain in documents:
        frame = packer.compress(plain)
        stream.write(frame)
        entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        names.append(NO_ID if name is None else name)
        total += len(plain) // 4
    index = np.array(names, "<i8").tobytes()
    stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
    entries.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = np.array(entries, ENTRY).tobytes()
    stream.write(struct.pack("<II", TABLE, len(table) + 9) + table + struct.pack("<IBI", len(entries), 0x80, FOOTER))
    return len(names), total


class TokenFile:
    """Random access to one file; `stream` is any seekable binary file."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != FOOTER or flags != 0x80:
            raise ValueError("not a seekable zstandard file with checksums")
        stream.seek(end - 9 - frames * ENTRY.itemsize)
        table = np.frombuffer(stream.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.r_[0, np.cumsum(table["packed"], dtype=np.int64)]
        self.table = table[:-1]
        stream.seek(int(self.starts[-2]) + 8)
        self.doc_ids = np.frombuffer(stream.read(int(table["packed"][-1]) - 8), "<i8")

    def read(self, position: int) -> np.ndarray:
        """Ids of the document at this position; decompresses its frame only."""
        self.stream.seek(int(self.starts[position]))
        entry = self.table[position]
        frame = self.stream.read(int(entry["packed"]))
        plain = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(entry["plain"])) if entry["plain"] else b""
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"checksum of document {position} does not match")
        return np.frombuffer(plain, "<u4")

    def find(self, doc_id: int) -> np.ndarray:
        """Ids of the first document with this id."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.read(at)


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pafs.LocalFileSystem(), uri)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all texts and write them to `folder`; returns a manifest: part, file, documents, ids.

    `folder` must be shared by all machines. Parts follow ascending ids, null
    ids first; equal ids are ordered by text. A null text has the end id alone.
    An attempt of a task that was lost leaves a file that no manifest names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()

        def rows():
            for batch in batches:
                for part in (step.to_pydict() for step in steps(batch)):
                    found = encode([t or "" for t in part["text"]])
                    yield from ((i, ids + end) for i, ids in zip(part["doc_id"], found, strict=True))
        todo = rows()
        first = next(todo, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        system, path = _open(f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}.zst")
        system.create_dir(os.path.dirname(path), recursive=True)
        with system.open_output_stream(path, compression=None) as stream:
            n, total = write_file(stream, (row for source in ([first], todo) for row in source))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [os.path.basename(path)], "documents": [n], "ids": [total]})

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(run, "part long, file string, documents long, ids long"))


def read_token_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Read written files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, path = _open(f"{folder}/{row['file']}")
            with system.open_input_file(path) as stream:
                file, start, out = TokenFile(stream), row["before"], []
                for at, name in enumerate(file.doc_ids.tolist()):
                    ids = file.read(at)
                    out.append((None if name == NO_ID else name, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
            names = ("doc_id", "start", "n_tokens", "ids_crc32")
            yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*out, strict=True), strict=True)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = manifest.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return (manifest.join(F.broadcast(starts), "part").select("file", "before")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents under the session's shared folder and return their digests as read back."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_token_digests(write_token_files(docs, tokenizer, folder), folder)
