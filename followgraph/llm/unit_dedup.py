"""Substring deduplication: repeated paragraphs, lines or sentences stay only at their first place.

Texts are cut into units that keep their offsets. Units are equal if their
128-bit digests are, taken of the letters and digits in lower case with one
space between words. Occurrences are ranked by document id and offset over the
whole corpus. All but the first are repeats; neighbouring repeats form a span
of the original text, which can be cut out. Blank lines, rules and other text
without letters and digits do not part neighbours; between two repeats they
belong to the span.

A line or paragraph that repeats an earlier one is reported whatever its length.
Sentences inside a line are reported if their span has at least ``min_words``
words, so that no short phrase is torn out of a text that is otherwise new.

Null and empty texts have no units, and neither have texts without letters and
digits. Documents with a null id are left as they are and protect nothing. Rows
that repeat an id are one document, whose equal units at equal offsets count
once. An empty table has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.llm.storage import stored
from followgraph.llm.text import columns_of

#: What ends a unit; the end belongs to the unit, so units add up to the text.
ENDS = {"paragraph": r"\n\s*\n", "line": r"\n", "sentence": r"\n|[.!?]+[ \t]+"}
_WORD = re.compile(r"[^\W_]+")


def units_of(text: str | None, unit: str) -> Iterator[tuple[int, int, int, int, bool, bytes]]:
    """Start, length, end of the unit before, word count, wholeness and digest of every unit that holds a word.

    Lines and paragraphs are whole. Among sentences each line is a unit too; it
    comes before its sentences, and stands for the sentence if it has only one.
    """
    text = text or ""
    start = first = before = 0
    inside: list[tuple[int, int, list[str]]] = []
    for end in [*(m.end() for m in re.finditer(ENDS[unit], text)), len(text)]:
        words = _WORD.findall(text[start:end].lower())
        if words:
            inside.append((start if inside else first, end, words))
        start = end
        if unit == "sentence" and end < len(text) and text[end - 1] != "\n":
            continue
        if inside:
            yield first, end - first, before, *_counted([w for *_, words in inside for w in words], True)
        if len(inside) > 1:
            for begin, stop, words in inside:
                yield begin, stop - begin, before, *_counted(words, False)
                before = stop
        if inside:
            before = end
        first, inside = end, []


def _counted(words: list[str], whole: bool) -> tuple[int, bool, bytes]:
    return len(words), whole, xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))


def units(docs: DataFrame, unit: str) -> DataFrame:
    """``(h1, h2, doc_id, start, length, before, words, whole)`` for every unit.

    The digest is ``h1`` and ``h2``; ``before`` is where the unit before it ends.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [list(units_of(t.as_py(), unit)) for t in part["text"]]
                rows = [u for doc in found for u in doc]
                if not rows:
                    continue
                *numbers, whole, digests = zip(*rows)
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                owner = np.repeat(np.arange(len(part)), [len(doc) for doc in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(halves[:, 0].copy()),
                        pa.array(halves[:, 1].copy()),
                        part["doc_id"].take(pa.array(owner)),
                        *(pa.array(c, pa.int32()) for c in numbers),
                        pa.array(whole),
                    ],
                    ["h1", "h2", "doc_id", "start", "length", "before", "words", "whole"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .mapInArrow(
            run, f"h1 bigint, h2 bigint, doc_id {id_type}, start int, length int, before int, words int, whole boolean"
        )
    )


def _in_spans(repeats: DataFrame) -> DataFrame:
    """``repeats`` with the number of their span.

    Sentences that a repeated line covers are left out. The line's own first place
    may be cut as sentences, so it takes the document that keeps its first sentence.
    """
    in_text = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
    sentence = F.when(F.lead("start").over(in_text) == F.col("start"), F.lead("first_doc_id").over(in_text))
    repeats = repeats.withColumn("first_doc_id", F.least("first_doc_id", sentence))
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    outer = repeats.withColumn("reached", F.coalesce(reached, F.lit(-1))).where("end > reached")
    apart = (F.col("reached") < F.col("before")).cast("int")
    return outer.withColumn("span", F.sum(apart).over(in_text)).drop("reached")


def repeated_spans(docs: DataFrame, unit: str = "sentence", min_words: int = 15) -> DataFrame:
    """``(doc_id, start, length, words, first_doc_id)`` of every span to remove.

    ``first_doc_id`` is the document that keeps the span's first unit.
    """
    found = units(docs, unit)
    place = F.struct("doc_id", "start")
    firsts = found.groupBy("h1", "h2").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min(F.when(F.col("whole"), place)).alias("first_whole")
    )
    # read back from files, the join's sides are its own, and Spark can split a very common unit
    firsts = stored(firsts.where("first <> last").drop("last"), "first-places")
    repeats = found.join(firsts, ["h1", "h2"]).where(place != F.col("first"))
    repeats = repeats.select(
        "doc_id",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        "before",
        "words",
        (F.col("whole") & (place != F.col("first_whole"))).alias("whole"),
        F.col("first.doc_id").alias("first_doc_id"),
    ).distinct()
    in_span = F.sum("words").over(Window.partitionBy("doc_id", "span"))
    removed = _in_spans(repeats).withColumn("in_span", in_span).where(F.col("whole") | (F.col("in_span") >= min_words))
    return (
        _in_spans(removed.drop("span", "in_span"))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).cast("long").alias("length"),
            F.sum("words").alias("words"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
        )
        .drop("span")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans cut out of their texts and the input's other columns.

    ``removed`` lists the start and length of each cut in the original text.
    """
    cuts = spans.groupBy(F.col("doc_id").alias("__cut_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("start"), F.col("length").cast("int").alias("length")))).alias("__cuts")
    )
    joined = docs.join(cuts, F.col("doc_id") == F.col("__cut_id"), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    kept = F.aggregate(
        "__cuts",
        start,
        lambda a, c: F.struct(
            F.concat(a["text"], F.substr("text", a["at"] + 1, c["start"] - a["at"])).alias("text"),
            (c["start"] + c["length"]).alias("at"),
        ),
        lambda a: F.concat(a["text"], F.substr("text", a["at"] + 1, F.length("text"))),
    )
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(kept)
    others = columns_of(docs, "removed", "text")
    return joined.select(*others, text.alias("text"), F.col("__cuts").alias("removed"))
