"""Line deduplication across documents, small edits included.

Lines within ``edits`` edit operations of each other are linked, and linked
lines form a class. Of each class the first line, by document id and line
number, stays; all others can be removed.

Links are found by segments: a line is cut into ``edits + 1`` segments, and a
line within the threshold must hold one of them unchanged, near its place. So
each different line is listed under its own segments and under the substrings
at which a line of equal or slightly smaller length could have one. Lines that
share a list are verified by edit distance, in a band of bits. Only lines that
share a list with another are ever fetched as text for that. Within a list the
search walks from link to link and leaves out what it has reached: it yields
links that connect each class, not all pairs.

Lines are compared without white space at their ends. Those of fewer than
``min_chars`` characters form a class only if they are equal, since a small edit
can change all that they say. Blank lines are left alone. Lines are identified by
64-bit hashes. Null and blank texts have no lines, and documents with a null id
are left as they are. Rows that repeat an id are one document. Very long lines are compared
whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.llm.storage import BROADCAST_KEYS, stored
from followgraph.llm.text import SPACES, whole
from followgraph.plans.components import connected_components


def same_start(a: str, b: str) -> int:
    """How many characters two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions or substitutions apart.

    What both have in common at the start needs no edit. ``reach[d]`` has a bit
    for each diagonal of the band that ``d`` edits can reach; the middle bit
    stands for equal positions in both strings.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = same_start(a, b)
    a, b = a[start:], b[start:]
    band = (1 << 2 * edits + 1) - 1
    reach = [(1 << edits + d + 1) - (1 << edits) for d in range(edits + 1)]
    for i, char in enumerate(a):
        match = 0
        for k in range(max(0, edits - i), min(2 * edits + 1, len(b) - i + edits)):
            if b[i + k - edits] == char:
                match |= 1 << k
        before = 0
        for d, now in enumerate(reach):
            after = now & match
            if d:
                after |= before | before >> 1 | reach[d - 1] << 1
            before, reach[d] = now, after & band
        if not reach[edits]:
            return False
    return bool(reach[edits] >> len(b) - len(a) + edits & 1)


def lists_of(line: str, edits: int) -> Iterator[tuple[int, bool]]:
    """The lists that a line is in, and whether one of its own segments puts it there.

    A line of length ``n`` has its segments listed by ``n`` and their number. A
    longer line looks at the places where such a segment can have moved, given
    the edits that may lie before and after it.
    """
    for shorter in range(edits + 1):
        n = len(line) - shorter
        for i in range(edits + 1):
            begin, end = n * i // (edits + 1), n * (i + 1) // (edits + 1)
            first = max(begin - i, begin + shorter - (edits - i), 0)
            last = min(begin + i, begin + shorter + (edits - i), len(line) - (end - begin))
            for at in range(first, last + 1):
                key = xxhash.xxh3_64_intdigest(line[at : at + end - begin], n * (edits + 1) + i)
                yield key - (1 << 63), not shorter and at == begin


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` of every line that is not blank."""
    each = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split(whole("text"), "\n")))
    line = F.btrim("col", F.lit(SPACES))
    return each.select("doc_id", F.col("pos").alias("line_no"), line.alias("line")).where("line <> ''")


def shared_lists(lines: DataFrame, edits: int) -> DataFrame:
    """``(list, line_id)`` of the lists that hold different lines."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                found = [
                    (key, line_id, own)
                    for line_id, line in zip(part["line_id"].to_pylist(), part["line"].to_pylist())
                    for key, own in lists_of(line, edits)
                ]
                columns = map(pa.array, zip(*found))
                yield pa.RecordBatch.from_arrays(list(columns), ["list", "line_id", "own"])

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(_rows(batches, "list", "line_id", "own"), key=lambda r: r[0]):
            rows = list(rows)
            if len(rows) > 1 and any(own for *_, own in rows):
                ids = sorted({line_id for _, line_id, _ in rows})
                if len(ids) > 1:
                    yield pa.RecordBatch.from_pydict({"list": [key] * len(ids), "line_id": ids})

    distinct = lines.select(F.xxhash64("line").alias("line_id"), "line").distinct()
    listed = distinct.mapInArrow(keys, "list bigint, line_id bigint, own boolean")
    return listed.repartition("list").sortWithinPartitions("list").mapInArrow(shared, "list bigint, line_id bigint")


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[n].to_pylist() for n in names))


def links(listed: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``(a, b)`` line ids that connect all lines within the threshold."""
    wanted = stored(listed.select("line_id").distinct(), "line-ids")
    few = wanted.count() <= BROADCAST_KEYS
    texts = (
        lines.select(F.xxhash64("line").alias("line_id"), "line")
        .join(F.broadcast(wanted) if few else wanted, "line_id", "left_semi")
        .distinct()
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches, "list", "line_id", "line"), key=lambda r: r[0]):
            left = [(line_id, line) for _, line_id, line in rows]
            found = []
            while left:
                frontier = [left.pop()]
                while frontier and left:
                    line_id, line = frontier.pop()
                    near = [within(line, other, edits) for _, other in left]
                    frontier += [x for x, linked in zip(left, near) if linked]
                    found += [(line_id, x[0]) for x, linked in zip(left, near) if linked]
                    left = [x for x, linked in zip(left, near) if not linked]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["a", "b"])

    together = listed.join(texts, "line_id").select("list", "line_id", "line")
    return together.repartition("list").sortWithinPartitions("list").mapInArrow(verify, "a bigint, b bigint")


def line_classes(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``(doc_id, line_no, class_id, first)`` of every line; ``first`` is the place that stays."""
    lines = _lines(docs)
    edited = lines.where(F.length("line") >= min_chars)
    listed = stored(shared_lists(edited, edits), "line-lists")
    # read back from files, both joins have plain tables on either side, and Spark can split a very common line
    joined = stored(connected_components(links(listed, edited, edits)).withColumnRenamed("id", "line_id"), "line-groups")
    placed = stored(lines.select("doc_id", "line_no", F.xxhash64("line").alias("line_id")), "line-places")
    classed = placed.join(joined, "line_id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_id").alias("class_id")
    )
    place = F.struct("doc_id", "line_no")
    firsts = classed.groupBy("class_id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = stored(firsts.where("first <> last").drop("last"), "first-lines")
    return classed.join(firsts, "class_id", "left").withColumn("first", F.coalesce("first", place))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``(doc_id, n_lines, removed)`` of every document that is not blank.

    ``removed`` has the numbers, from 0, of the lines that an earlier one makes redundant.
    """
    repeated = F.struct("doc_id", "line_no") != F.col("first")
    return (
        line_classes(docs, edits, min_chars)
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set(F.when(repeated, F.col("line_no")))).alias("removed"),
        )
    )


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeated``, with the input's columns."""
    removed = repeated.where(F.size("removed") > 0).select(F.col("doc_id").alias("__cut_id"), F.col("removed").alias("__cut"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__cut", i))
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, F.col("doc_id") == F.col("__cut_id"), "left").withColumn("text", text).drop("__cut_id", "__cut")
