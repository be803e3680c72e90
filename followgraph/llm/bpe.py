"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

Long text is cut in halves until the pieces are short; the pieces are encoded
in parallel and joined pairwise up the tree. A join encodes a window around
the cut anew. The window grows until its first token is the left side's and
one of its later tokens the right side's: a token sequence in which all
neighbours belong together is the encoding of its text, so what lies beyond the
agreed tokens stands. A join without agreement ends with a window over both
sides, which is the plain encoding.

The vocabulary is a JSON file of the ``tokenizers`` library (byte-level BPE);
ids and texts are those of that library, special tokens in a text included.

Null text encodes as empty text, and empty text has no tokens. Null ids decode
to empty text. Repeated rows are encoded each. Columns other than the text are
kept; one named like the new column is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.llm.text import columns_of, whole

#: How byte-level BPE splits text before merging, as its vocabulary was made.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters are cut; so many characters on each side form the first window.
PIECE, WINDOW = 1 << 14, 64
#: Bytes beyond a token that may decide how the text before them is split.
LOOKAHEAD = 32


def _byte_of() -> dict[str, int]:
    """The byte behind each character that stands for one in the vocabulary's strings."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """A byte-level vocabulary with tree-wise encoding of long texts."""

    def __init__(self, vocabulary: str, piece: int = PIECE, window: int = WINDOW):
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of()
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.coding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.piece, self.window = piece, window
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def encode(self, text: str, threads: int = 2) -> list[int]:
        if len(text) <= self.piece:
            return self._plain(text)
        pieces = self._halves(text)
        done = self.coding.encode_batch(pieces, num_threads=threads, allowed_special="all")
        sides = [(p.encode("utf-8", "replace"), ids) for p, ids in zip(pieces, done)]
        while len(sides) > 1:
            joined = [self.join(*a, *b) for a, b in zip(sides[::2], sides[1::2])]
            sides = joined + sides[len(joined) * 2 :]
        return sides[0][1]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _plain(self, text: str) -> list[int]:
        return self.coding.encode(text, allowed_special="all")

    def _halves(self, text: str) -> list[str]:
        count = 1
        while len(text) > self.piece * count:
            count *= 2
        cuts = [len(text) * i // count for i in range(count + 1)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def join(self, left: bytes, a: list[int], right: bytes, b: list[int]) -> tuple[bytes, list[int]]:
        """The text of both sides and its encoding, from the encodings of the sides."""
        text, size = left + right, self.window
        while size < max(len(left), len(right)):
            start, i = self._back(left, a, size)
            end = min(len(left) + size, len(text))
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
            middle = self._plain(text[start:end].decode())
            agreed = middle[:1] == a[i : i + 1] and self._agree(middle, start, b, len(left), end)
            if agreed:
                k, j = agreed
                return text, a[:i] + middle[:k] + b[j:]
            size *= 2
        return text, self._plain(text.decode())

    def _back(self, left: bytes, a: list[int], size: int) -> tuple[int, int]:
        """The last token that begins ``size`` bytes or more before the cut, at a whole character."""
        start, i = len(left), len(a)
        while i and (len(left) - start < size or left[start] & 0xC0 == 0x80):
            i -= 1
            start -= len(self.bytes_of[a[i]])
        return start, i

    def _agree(self, middle: list[int], start: int, b: list[int], cut: int, end: int) -> tuple[int, int] | None:
        """Where the window's and the right side's tokens first coincide, well before the window ends."""
        at, j = cut, 0
        for k, token in enumerate(middle):
            while at < start:
                at += len(self.bytes_of[b[j]])
                j += 1
            if start + len(self.bytes_of[token]) + LOOKAHEAD > end:
                return None
            if at == start and start > cut and b[j] == token:
                return k, j
            start += len(self.bytes_of[token])
        return None


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job starts and sent along with it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: binary, little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def ids(text: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array((np.array(codec.encode(t.as_py()), "<u4").tobytes() for t in text), pa.binary())

    return _replaced(docs.withColumn("text", whole("text")), "text", "token_ids", "binary", ids)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``text`` in place of ``token_ids``."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def text(ids: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array((codec.decode(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in ids), pa.string())

    return _replaced(tokens, "token_ids", "text", "string", text)


def _replaced(df: DataFrame, old: str, new: str, kind: str, change) -> DataFrame:
    source = df.select(*columns_of(df, old, new), F.col(old).alias(new))
    names = source.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], change(part.columns[-1])], names)

    schema = source.drop(new).schema.add(new, kind)
    return source.mapInArrow(run, schema)
