"""Exact deduplication through an extendible-hash index in the shared folder.

Texts are equal when they are identical after every run of white space became
one space. The index maps a text's 64-bit key to the document that stays:

1. Each task merges the equal texts of a batch, so thousands of copies leave it
   as a few rows with the smallest id and their number.
2. The directory maps the first bits of a key to a bucket. It doubles (one more
   bit) for as long as a bucket is overfull and can be split; buckets that fit
   keep fewer bits and span several directory slots.
3. Each bucket, a range of keys, goes to one owner task. It reads its texts in the
   order of their keys, compares the bytes of those with the same key, and chains
   different ones. It writes the bucket's entries.

Documents find their entry by key and by the SHA-256 that the index keeps of
each text whose bytes were compared.

Null text counts as empty, and all empty texts are equal. Of equal texts the
smallest id stays; a null id stays only where no row of the group has an id,
and rows that repeat the id that stays all stay. Ids may have any type with an
order. Very long texts are compared whole. An empty table gives an empty index and result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from followgraph.llm.storage import stored, without
from followgraph.llm.text import one_spaced
from followgraph.session import scratch_path, shuffle_partitions

#: Texts a bucket holds before it splits; fewer where that leaves tasks without a bucket.
BUCKET_ENTRIES = 20_000
_SIZE = StructField("group_size", LongType())


def _keyed(docs: DataFrame) -> DataFrame:
    text = one_spaced("text")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), "text"
    )


def merged_texts(docs: DataFrame) -> DataFrame:
    """``(key, text, keep_id, group_size)``: the texts of all documents, equal ones merged batch by batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_id = pc.sort_indices(batch["doc_id"], null_placement="at_end")
            texts = batch["text"].dictionary_encode().indices.take(by_id).to_numpy()
            _, first, copies = np.unique(texts, return_index=True, return_counts=True)
            rows = batch.take(by_id.take(pa.array(first)))
            columns = [rows["key"], rows["text"], rows["doc_id"], pa.array(copies, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text", "keep_id", "group_size"])

    keep_id = StructField("keep_id", docs.schema["doc_id"].dataType)
    schema = StructType([StructField("key", LongType()), StructField("text", StringType()), keep_id, _SIZE])
    return _keyed(docs).mapInArrow(run, schema)


def owned_entries(texts: DataFrame) -> DataFrame:
    """One entry per different text, from ``merged_texts`` that are sorted by key in each partition."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("key", "text", "keep_id", "group_size")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for key, same_key in groupby(rows(batches), key=itemgetter(0)):
            chain: dict[str, tuple] = {}
            for _, text, keep_id, size in same_key:
                held = chain.get(text)
                if held:
                    ids = [i for i in (held[0], keep_id) if i is not None]
                    keep_id, size = min(ids, default=None), held[1] + size
                chain[text] = keep_id, size
            found += [(key, hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest(), *kept) for t, kept in chain.items()]
            if len(found) >= 10_000:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        key, digest, keep_id, size = zip(*found)
        columns = [pa.array(key, pa.int64()), pa.array(digest, pa.binary()), pa.array(keep_id, id_type), pa.array(size, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["key", "digest", "keep_id", "group_size"])

    keep_id = texts.schema["keep_id"]
    id_type = to_arrow_type(keep_id.dataType)
    schema = StructType([StructField("key", LongType()), StructField("digest", BinaryType()), keep_id, _SIZE])
    return texts.mapInArrow(run, schema)


def directory(held: dict[int, int], depth: int, bucket_entries: int) -> list[tuple[int, int]]:
    """``(first slot, bits)`` of every bucket, from the number of texts in each of ``2 ** depth`` slots."""
    buckets, open_buckets = [], [(0, 0)]
    while open_buckets:
        first, bits = open_buckets.pop()
        width = 1 << (depth - bits)
        if bits == depth or sum(held.get(s, 0) for s in range(first, first + width)) <= bucket_entries:
            buckets.append((first, bits))
        else:
            open_buckets += [(first, bits + 1), (first + width // 2, bits + 1)]
    return sorted(buckets)


def build_index(docs: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``docs`` to ``path``, one file for each bucket, and return it."""
    spark = docs.sparkSession
    texts = stored(merged_texts(docs), "merged-texts")
    total = texts.count()
    bucket_entries = max(1, min(bucket_entries, total // shuffle_partitions(spark)))
    depth = ceil(log2(max(total, 1) / bucket_entries)) + 2  # keys are spread evenly: two bits more tell full from overfull
    slot = F.shiftrightunsigned("key", 64 - depth).cast("int")
    held = dict(texts.groupBy(slot.alias("slot")).count().collect())
    buckets = directory(held, depth, bucket_entries)
    slots = [(s, number) for number, (first, bits) in enumerate(buckets) for s in range(first, first + (1 << depth - bits))]
    slot_table = F.broadcast(spark.createDataFrame(slots, "slot int, bucket int"))
    placed = texts.withColumn("slot", slot).join(slot_table, "slot").drop("slot")
    owned = owned_entries(placed.repartitionById(len(buckets), "bucket").sortWithinPartitions("key"))
    owned.write.parquet(path)
    return spark.read.schema(owned.schema).parquet(path)


def find_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Every document with its digest, the id that stays, the group's size and whether it stays."""
    index = build_index(docs, index_path or scratch_path(docs.sparkSession, "text-index"))
    digests = _keyed(docs).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    entries = index.select("key", F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    return digests.join(entries, ["key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the input's columns."""
    copies = find_copies(docs).where("not kept").select("doc_id", "text_sha256")
    return without(
        docs, copies, doc_id=F.col("doc_id"), text_sha256=F.sha2(one_spaced("text"), 256)
    )
