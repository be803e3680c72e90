"""SimHash near-duplicates: fingerprints that differ in few bits, linked transitively.

A fingerprint has a bit set if more than half of the text's word shingles have
it in their XXH64 hash. Two fingerprints link at ``max_bits`` differing bits or
fewer; a document's component is the smallest id it reaches over links.

Candidates come from bit blocks: with ``max_bits + 3`` blocks, two linked
fingerprints agree on at least three, so each is listed under every choice of
three blocks. Within such a list, a table of Hamming distances to reference
fingerprints (pivots) decides who is compared: by the triangle inequality, two
fingerprints cannot link if their distances to any pivot differ by more than
``max_bits``. The list is sorted by the first pivot and searched in that
window, the largest difference over the others discards the rest, and the
survivors are verified bit by bit. The search walks from link to link and
leaves out what it has reached, so it yields a spanning forest, never all
pairs of a dense group.

Null and empty texts have fingerprint zero, which links like any other. Texts
with fewer words than a shingle are one shingle. Whole texts count, repeated
shingles included. Rows that repeat an id are one document with several
fingerprints. Rows with a null id take the component of their fingerprint but
link nothing themselves; it is null if no other row has the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.llm.storage import stored, without
from followgraph.plans.components import connected_components

SEED = 42
#: Reference fingerprints: the hashes of the numbers 0 to 31.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(32)], dtype=np.uint64)
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit SimHash of a whole text over shingles of ``width`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, total - start)
        block = np.fromiter(islice(hashes, n), dtype="<u8", count=n)
        bits = np.unpackbits(block.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), width) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, bits bigint")


def block_masks(max_bits: int) -> list[int]:
    """Masks that keep three of ``max_bits + 3`` bit blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + 4).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one list of different fingerprints."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    bits, table = bits[order], table[order]
    left = np.arange(len(bits))  # not reached yet, still sorted by the first pivot
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = table[left, 0]
            low, high = np.searchsorted(near, [table[x, 0] - max_bits, table[x, 0] + max_bits + 1])
            window = left[low:high]
            close = np.abs(table[window] - table[x]).max(axis=1, initial=0) <= max_bits
            found = np.flatnonzero(close)
            found = found[np.bitwise_count(bits[window[found]] ^ bits[x]) <= max_bits]
            for y in window[found]:
                yield int(order[x]), int(order[y])
            frontier.extend(window[found])
            left = np.delete(left, low + found)


def links(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` document pairs that connect all linked fingerprints of ``(bits, first_id)``."""
    lists = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))])
    listed = (
        marked.select(F.explode(lists).alias("list"), "bits", "first_id")
        .repartition("list")
        .sortWithinPartitions("list", "bits")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last list may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            keys = rows["list"].to_numpy()
            start_of_last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from link_lists(rows.slice(0, start_of_last))
            held = rows.slice(start_of_last)
        if held is not None:
            yield from link_lists(held)

    def link_lists(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        keys, bits = rows["list"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        first = starts[ends - starts == 2]  # lists of two, all at once
        tables = [np.bitwise_count(bits[at, None] ^ PIVOTS).astype(np.int16) for at in (first, first + 1)]
        first = first[np.abs(tables[0] - tables[1]).max(axis=1, initial=0) <= max_bits]
        first = first[np.bitwise_count(bits[first] ^ bits[first + 1]) <= max_bits]
        a, b = first.tolist(), (first + 1).tolist()
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            for x, y in spanning_links(bits[start:end], max_bits):
                a.append(start + x)
                b.append(start + y)
        ids = rows["first_id"].combine_chunks()
        if a:
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    id_type = marked.schema["first_id"].dataType.simpleString()
    return listed.mapInArrow(run, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every document."""
    marked = stored(fingerprints(docs, width), "fingerprints")
    firsts = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(links(firsts, max_bits))
    components = firsts.join(joined, firsts["first_id"] == joined["id"], "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(components, "bits", "left").select("doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with the smallest id of their component, with the input's columns."""
    others = near_duplicates(docs, width, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return without(docs, others, doc_id=F.col("doc_id"))
