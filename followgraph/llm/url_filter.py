"""URL filters: all wildcard rules matched at once by a bit-parallel automaton.

A pattern is matched against a whole address, ``.host/path``: the dot in front
lets ``*.example.net`` cover a host and its subdomains alike. ``*`` stands for any
run of characters without ``/``, ``**`` for any run, ``?`` for one character
other than ``/``, and a backslash takes the next character literally.

Every pattern owns a row of bits, one for its start and one for each character;
a set bit says that the pattern is matched up to there. The rows lie side by side
in 64-bit words. One more character of the address moves all bits on by one,
keeps those whose character fits (Shift-And), and lets the bits in front of a
wildcard stay. All addresses of a batch step together, so the cost is the length
of the addresses times the number of words, however many patterns match.

A null address, or one without ``://``, has an empty host and path and matches
only patterns that accept ``.`` alone. Of several rules that match, the longest wins; of
equally long ones, the one listed first. Addresses without a matching rule are
allowed unless ``default`` says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of state held at once in a task: 32 MB.
WORDS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the addresses that ``pattern`` matches; ``name`` identifies it in results."""

    name: str
    pattern: str
    verdict: str


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for ``host`` with all its subdomains, and for every path that starts with ``path``."""
    return Rule(host + path, f"*.{literal(host)}{literal(path)}**", verdict)


def literal(text: str) -> str:
    """``text`` as a pattern that matches nothing else."""
    return "".join("\\" + c if c in "*?\\" else c for c in text)


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host up to ``/``, ``?`` or ``#`` in lower case, then the path up to ``?`` or ``#``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


class Automaton:
    """The bit masks of several patterns over the bytes of UTF-8 text."""

    def __init__(self, patterns: Sequence[str]):
        steps: list[np.ndarray] = []  # for each bit, the bytes that lead to it
        stays: list[np.ndarray] = []  # and those on which it stays set
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(steps))
            steps.append(np.zeros(256, bool))
            stays.append(np.zeros(256, bool))
            for kind, value in tokens(pattern):
                if kind == "run":
                    stays[-1] = stays[-1] | value
                else:
                    steps.append(value)
                    stays.append(CONTINUES if kind == "any" else np.zeros(256, bool))
            self.ends.append(len(steps) - 1)
        self.words = -(-len(steps) // 64) or 1
        self.step, self.stay = self.packed(steps), self.packed(stays)
        self.first = np.zeros(self.words, np.uint64)
        for bit in self.starts:
            self.first[bit // 64] |= np.uint64(1 << bit % 64)

    def packed(self, rows: list[np.ndarray]) -> np.ndarray:
        """``[byte, word]`` masks from one row of 256 truth values per bit."""
        table = np.zeros((256, self.words * 64), bool)
        for bit, row in enumerate(rows):
            table[:, bit] = row
        return np.packbits(table, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    def first_match(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """For each piece of ``text``, the number of the first pattern that matches all of it, or -1."""
        order = np.argsort(-length, kind="stable")  # the longest first: those still running are a prefix
        start, length = start[order], length[order]
        state = np.repeat(self.first[None, :], len(order), axis=0)
        running = len(order)
        for at in range(int(length[0]) if running else 0):
            running = int(np.searchsorted(-length[:running], -at, side="left"))
            now, byte = state[:running], text[start[:running] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.full(len(order), -1)
        for number in range(len(self.ends) - 1, -1, -1):
            word, bit = divmod(self.ends[number], 64)
            found[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1] = number
        back = np.empty_like(found)
        back[order] = found
        return back


ANY = np.ones(256, bool)
NO_SLASH = np.arange(256) != ord("/")
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # the later bytes of one character


def tokens(pattern: str) -> Iterator[tuple[str, np.ndarray]]:
    """The parts of a pattern with the bytes they accept."""
    at = 0
    while at < len(pattern):
        if pattern.startswith("**", at):
            yield "run", ANY
            at += 2
            continue
        char = pattern[at]
        at += 1
        if char == "*":
            yield "run", NO_SLASH
        elif char == "?":
            yield "any", NO_SLASH & ~CONTINUES
        else:
            if char == "\\" and at < len(pattern):
                char = pattern[at]
                at += 1
            for byte in char.encode("utf-8"):
                yield "byte", np.arange(256) == byte


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a struct ``judged`` of ``host``, ``path``, ``rule`` (null if none matches) and ``verdict``.

    The rules travel with the tasks: they are a list that the caller holds in memory.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([r.pattern for r in ranked])
    names = pa.array([r.name for r in ranked], pa.string())
    verdicts = pa.array([r.verdict for r in ranked], pa.string())
    at_once = max(1, WORDS_AT_ONCE // automaton.words)
    others = [c for c in pages.columns if c.lower() != "judged"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                rows = batch.slice(start, at_once)
                number = match(rows.column(rows.num_columns - 1))
                hit = pa.array(number, pa.int32(), mask=number < 0)
                judged = [rows.column(i) for i in range(rows.num_columns - 3, rows.num_columns - 1)]
                judged += [names.take(hit), verdicts.take(hit).fill_null(default)]
                struct = pa.StructArray.from_arrays(judged, ["host", "path", "rule", "verdict"])
                kept = [rows.column(i) for i in range(rows.num_columns - 3)]
                yield pa.RecordBatch.from_arrays([*kept, struct], [*others, "judged"])

    def match(address: pa.Array) -> np.ndarray:
        parts = [a.encode("utf-8", "surrogatepass") for a in address.to_pylist()]
        length = np.array([len(p) for p in parts], np.int64)
        return automaton.first_match(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(length) - length, length)

    host, path = host_and_path(F.col(f"`{url}`"))
    split = pages.select(*[F.col(f"`{c}`") for c in others], host.alias("__host"), path.alias("__path"))
    judged = StructType([StructField(name, StringType()) for name in ("host", "path", "rule", "verdict")])
    kept = [f for f in pages.schema.fields if f.name in others]
    addressed = split.withColumn("__address", F.concat(F.lit("."), "__host", "__path"))
    return addressed.mapInArrow(run, StructType([*kept, StructField("judged", judged)]))
