"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are identical, with
the smallest such period, at least two periods long and not extendable on either
side. Words ``i`` and ``i + q`` that are identical are a match at lag ``q``; a run of
period ``q`` is a maximal stretch of matches at lag ``q``, followed by ``q`` words.

Texts are cut into tiles, separately for each octave of periods: the longer the
periods, the longer the tiles and what neighbours share. Every tile is solved on
its own. From a boundary at every half period of the octave, it takes the Z values
of the lags of that octave: how far the words from the boundary agree with those
``q`` words further on, and likewise backwards. A run covers a whole block after one
of its boundaries, so only lags at which the hash of that block comes back are
compared, word by word. Lags below the first octave are compared everywhere.

A tile sees a long run only in part. Neighbours overlap by two periods, so every
part worth keeping has at least the matches that a run needs; parts are brought
together by document and period and joined where they meet.

Null texts count as empty. Empty texts, and texts without repetition, have no
runs. Rows are told apart by id and text: rows that share an id, or have none,
keep their own runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from followgraph.llm.storage import BROADCAST_KEYS, stored
from followgraph.llm.text import columns_of, whole

#: Lags below this are compared at every word.
FIRST_OCTAVE = 16
#: Periods below this share one tile.
SHARED_TILE = 256
TILE_WORDS = 4096
#: Texts with more characters have their tiles spread over tasks.
LONG_TEXT = 50_000


def word_numbers(text: str) -> np.ndarray:
    """The words of a text as numbers that are equal where the words are."""
    known: dict[bytes, int] = {}
    found = text.encode("utf-8", "surrogatepass").split()  # bytes: only ASCII white space separates
    return np.fromiter((known.setdefault(w, len(known)) for w in found), np.int32, len(found))


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``(low, high, start, stop)``: the tiles of ``n`` words for the periods from ``low`` to below ``high``."""
    low, high = 1, SHARED_TILE
    while 2 * low <= n:
        step, start = max(TILE_WORDS, 4 * high), 0
        while True:
            stop = min(n, start + step + 2 * high)
            yield low, high, start, stop
            if stop == n:
                break
            start += step
        low, high = high, 2 * high


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    end, start, step = min(len(a), len(b)), 0, 64
    while start < end:
        stop = min(end, start + step)
        differs = a[start:stop] != b[start:stop]
        first = int(differs.argmax())
        if differs[first]:
            return start + first
        start, step = stop, step * 4
    return end


def needed(period: int, shortest: int) -> int:
    """The matches in a run of ``period`` that is at least ``shortest`` words and two periods long."""
    return max(period, shortest - period)


@lru_cache(maxsize=1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return (*found, n) if n > 1 else tuple(found)


def is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the ``period`` words from ``start`` are not themselves a repetition of fewer words."""
    block = words[start : start + period]
    return all(agreement(block, block[period // f :]) < period - period // f for f in prime_factors(period))


def short_lags(words: np.ndarray, low: int, high: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, stop)`` of the stretches of matches at lags from ``low`` to below ``high``."""
    for lag in range(low, min(high, len(words) // 2 + 1)):
        same = words[lag:] == words[:-lag]
        if np.count_nonzero(same) < needed(lag, shortest):
            continue
        turns = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        for start, stop in turns.reshape(-1, 2)[turns[1::2] - turns[::2] >= needed(lag, shortest)].tolist():
            if is_smallest(words, start, lag):
                yield lag, start, stop


def octave(words: np.ndarray, blocks: np.ndarray, low: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """The same for lags from ``low`` to below ``2 * low``; ``blocks`` holds the hash of ``low / 2`` words from each word."""
    half = low // 2
    boundaries = np.arange(0, len(words) - low - half + 1, half)
    if not len(boundaries):
        return
    padded = np.concatenate([blocks, np.zeros(2 * low, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, low)[boundaries + low]
    rows, lags = np.nonzero(ahead == blocks[boundaries, None])
    solved: dict[int, int] = {}  # for each lag, where its last stretch ended
    for row, hits in groupby(zip(rows.tolist(), (lags + low).tolist()), key=itemgetter(0)):
        at = int(boundaries[row])
        found = np.array([lag for _, lag in hits])
        if len(found) > 1 and (root := int(np.diff(found).min())) <= half // 2:
            # the block is periodic itself: lags made of its period belong to a shorter one
            reach = root + agreement(words[at:], words[at + root :])
            found = found[(found % root != 0) | (found > reach)]
        for lag in found.tolist():
            if solved.get(lag, 0) > at:
                continue
            forward = agreement(words[at:], words[at + lag :])
            back = agreement(words[:at][::-1], words[: at + lag][::-1])
            solved[lag] = at + forward
            if forward + back >= needed(lag, shortest) and is_smallest(words, at, lag):
                yield lag, at - back, at + forward


def solve(words: np.ndarray, low: int, high: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, stop)``: stretches of matches within one tile, for periods from ``low`` to below ``high``."""
    if low < FIRST_OCTAVE:
        yield from short_lags(words, low, min(high, FIRST_OCTAVE), shortest)
    width, blocks = 1, words.astype(np.uint64) + np.uint64(1)
    while 2 * width < high and 4 * width <= len(words):
        if 2 * width >= max(low, FIRST_OCTAVE):
            yield from octave(words, blocks, 2 * width, shortest)
        blocks = blocks[:-width] * np.uint64(0x9E3779B97F4A7C15) + blocks[width:]
        blocks ^= blocks >> np.uint64(29)
        width *= 2


def find_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``(doc_id, digest, start, period, length)``: all runs of at least ``shortest`` words, numbered from 0.

    ``digest`` is the MD5 of the text.
    """
    doc_id = StructField("doc_id", docs.schema["doc_id"].dataType)
    key = [doc_id, StructField("digest", StringType())]
    numbers = [StructField(name, IntegerType()) for name in ("low", "high", "start")]
    tile_type = StructType([*key, *numbers, StructField("words", BinaryType())])
    part_type = StructType([*key, *[StructField(name, LongType()) for name in ("period", "start", "stop")]])

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                words = word_numbers(text.as_py())
                cut = list(tiles(len(words)))
                for first in range(0, len(cut), 16):
                    some = cut[first : first + 16]
                    own = [batch[name].take(pa.array([row] * len(some), pa.int32())) for name in ("doc_id", "digest")]
                    low, high, start, _ = (pa.array(c, pa.int32()) for c in zip(*some))
                    held = pa.array([words[a:b].tobytes() for _, _, a, b in some], pa.binary())
                    yield pa.RecordBatch.from_arrays([*own, low, high, start, held], tile_type.names)

    def solve_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, (low, high, start, words) in enumerate(zip(*(batch[c].to_pylist() for c in tile_type.names[2:]))):
                for period, a, b in solve(np.frombuffer(words, np.int32), low, high, shortest):
                    rows.append(row)
                    parts.append((period, start + a, start + b))
            if rows:
                own = [batch[name].take(pa.array(rows, pa.int32())) for name in ("doc_id", "digest")]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, pa.int64()) for c in zip(*parts))], part_type.names)

    texts = docs.select("doc_id", whole("text").alias("text")).withColumn("digest", F.md5("text"))
    is_long = F.length("text") > LONG_TEXT
    spread = texts.where(is_long).mapInArrow(explode, tile_type).repartition("doc_id", "digest", "low", "start")
    parts = texts.where(~is_long).mapInArrow(explode, tile_type).union(spread).mapInArrow(solve_tiles, part_type)
    return joined_parts(parts.distinct())


def joined_parts(parts: DataFrame) -> DataFrame:
    """Join the parts of each run where they meet."""
    same = Window.partitionBy("doc_id", "digest", "period").orderBy("start", "stop")
    reached = F.max("stop").over(same.rowsBetween(Window.unboundedPreceding, -1))
    opens = parts.withColumn("opens", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    return (
        opens.withColumn("run", F.sum("opens").over(same.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "digest", "period", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select("doc_id", "digest", "start", "period", (F.col("stop") - F.col("start") + F.col("period")).alias("length"))
    )


def collapse(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``docs`` with each run cut down to its first period, and ``runs``, an array by start and period.

    ``text`` becomes the words that are left, joined by one space. A word goes if it
    lies in any run after that run's first period.
    """
    found = stored(find_runs(docs, shortest), "periodic-runs")
    listed = found.groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest")).agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )
    if found.count() <= BROADCAST_KEYS:
        listed = F.broadcast(listed)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.md5("text") == F.col("__digest"))
    kept = docs.select(*columns_of(docs, "text", "runs"), whole("text").alias("text"))
    marked = kept.join(listed, same, "left").drop("__id", "__digest")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_repeats(t.as_py(), r.as_py()) for t, r in zip(batch["text"], batch["runs"])]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    told = marked.withColumn("runs", F.coalesce("runs", F.array().cast(marked.schema["runs"].dataType)))
    return told.mapInArrow(run, told.schema)


def without_repeats(text: str, runs: list[dict]) -> str:
    words = text.encode("utf-8", "surrogatepass").split()
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [w for w, k in zip(words, kept.tolist()) if k]
    return b" ".join(words).decode("utf-8", "surrogatepass")
