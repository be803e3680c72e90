"""Language identification with interpolated Kneser-Ney character models.

A text is read as lower-case letters, with every run of other characters as one
space. Each language has a model over character n-grams up to ``ORDER``; the
prediction is the language with the lowest cross-entropy per character. The
probabilities of all languages sit side by side in arrays sorted by n-gram
hash, one array for each order, so a whole batch of texts is scored with a few
binary searches.

The models are fitted on a bounded sample: about ``docs_per_language``
documents of each language, chosen by a hash of their id. A quarter of them is
left out of the models and calibrates the rejection: a text is rejected if its
cross-entropy lies further above its language's usual value than that of any
calibration text, with a margin, the allowance shrinking with its length.

Null texts and texts without a letter are ``und`` with score 0 and rejected;
without labelled rows every text is. Rows with a null label teach nothing. Ties
go to the language first in code point order. Repeated rows count repeatedly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.storage import without

ORDER = 4
DOCS_PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Calibration: how far beyond the farthest calibration text a text may lie.
MARGIN = 3.0
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, the code point itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    table[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
    return np.where(table == 1, np.arange(0x110000, dtype=np.uint32), np.uint32(32))


def letters_of(text: str | None) -> np.ndarray:
    """Code points of the text as the models read it, each run of letters followed by a space.

    ``ORDER - 1`` spaces stand before the first letter, so that every character
    has a full context. Without a letter the result is empty.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.concatenate([_letters()[codes], np.array([32], np.uint32)])
    codes = codes[(codes != 32) | (np.r_[np.uint32(32), codes[:-1]] != 32)]
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes]) if len(codes) else codes


def gram_hashes(codes: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash for each run of ``n`` code points, or for those that begin at ``starts``."""
    length = len(codes) - n + 1 if starts is None else len(starts)
    out = np.zeros(max(length, 0), dtype=np.uint64)
    for i in range(n):
        out += codes[i : i + len(out)] if starts is None else codes[starts + i]
        out += np.uint64(1)
        out *= _PRIME
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Models:
    """Kneser-Ney models of all languages over shared, sorted n-gram hashes."""

    languages: list[str]
    grams: list[SortedHashes]  # by order from 1
    costs: list[np.ndarray]  # -ln P(last character | those before), a column for each language
    contexts: list[SortedHashes]  # by length from 0
    backoffs: list[np.ndarray]  # -ln of the share a context leaves to shorter ones
    unseen: float  # cost of a character that no language has
    usual: np.ndarray | None = None  # each language's mean cost per character
    allowed: np.ndarray | None = None  # and how far above it a text of one character may lie

    def costs_of(self, texts: list[np.ndarray]) -> np.ndarray:
        """The summed cost of each text's characters: a row for each text, a column for each language."""
        stream = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(ORDER - 1, len(stream), _AT_ONCE):
            costs = self._block(stream[begin - ORDER + 1 : begin + _AT_ONCE])
            end = begin + len(costs)
            for k in range(ORDER - 1):  # the spaces before a text cost nothing
                at = starts[:-1] + k - begin
                costs[at[(at >= 0) & (at < len(costs))]] = 0
            first, last = np.searchsorted(starts, [begin, end], side="right") - 1
            inside = np.r_[begin, starts[first + 1 : last + 1]]
            inside = inside[inside < end]
            total[first : first + len(inside)] += np.add.reduceat(costs, inside - begin, axis=0, dtype=np.float64)
        return total

    def _block(self, codes: np.ndarray) -> np.ndarray:
        """The cost of every character from the one at ``ORDER - 1`` on."""
        hashes = gram_hashes(codes, ORDER)
        where, found = self.grams[-1].find(hashes)
        out = self.costs[-1].take(where, axis=0)
        rest = np.flatnonzero(~found)  # characters whose n-gram no language has
        out[rest] = 0
        for n in range(ORDER - 1, -1, -1):
            if not len(rest):
                break
            context = gram_hashes(codes, n, rest + ORDER - 1 - n)
            where, found = self.contexts[n].find(context)
            out[rest[found]] += self.backoffs[n][where[found]]
            if n == 0:
                out[rest] += self.unseen
                break
            where, found = self.grams[n - 1].find(gram_hashes(codes, n, rest + ORDER - n))
            out[rest[found]] += self.costs[n - 1][where[found]]
            rest = rest[~found]
        return out


class SortedHashes:
    """A sorted hash array with the place where each range of leading bits begins."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        bits = min(len(hashes).bit_length() + 3, 24)
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, and whether it is there at all."""
        last = len(self.hashes) - 1
        where = np.minimum(self.begin[wanted >> self.shift], last)
        behind = np.flatnonzero(self.hashes[where] < wanted)
        while len(behind):
            where[behind] += 1
            behind = behind[where[behind] <= last]
            behind = behind[self.hashes[where[behind]] < wanted[behind]]
        np.minimum(where, last, out=where)
        return where, self.hashes[where] == wanted


def fit(counts: dict[str, Counter]) -> Models:
    """Models from each language's counts of ``ORDER``-character strings.

    Shorter n-grams are counted by the different characters that precede them,
    as Kneser-Ney smoothing asks.
    """
    languages = sorted(counts)
    by_order = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        by_order[n] = {lang: Counter(g[1:] for g in by_order[n + 1][lang]) for lang in languages}
    alphabet = {g for lang in languages for g in by_order[1][lang]}
    uniform = 1 / (len(alphabet) + 1)

    grams, costs, contexts, backoffs = [], [], [], []
    lower: dict[str, np.ndarray] = {"": np.full(len(languages), uniform)}
    for n in range(1, ORDER + 1):
        total = {}  # context -> for each language: its count, and the share left to shorter contexts
        discounts = []
        for k, lang in enumerate(languages):
            seen = by_order[n][lang]
            of = Counter(seen.values())
            d = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
            discounts.append(d)
            for gram, c in seen.items():
                row = total.setdefault(gram[:-1], np.zeros((2, len(languages))))
                row[0, k] += c
                row[1, k] += min(d, c)
        left = {h: np.where(t[0] > 0, t[1] / np.maximum(t[0], 1e-300), 1.0) for h, t in total.items()}
        now = {}
        for gram in set().union(*(by_order[n][lang] for lang in languages)):
            t = total[gram[:-1]]
            c = np.array([by_order[n][lang][gram] for lang in languages], dtype=float)
            own = np.maximum(c - np.array(discounts), 0) / np.maximum(t[0], 1)
            now[gram] = own + left[gram[:-1]] * lower[gram[1:] if n > 1 else ""]
        keys, values = _by_hash(now, n)
        grams.append(SortedHashes(keys))
        costs.append(-np.log(values).astype(np.float32))
        keys, values = _by_hash(left, n - 1)
        contexts.append(SortedHashes(keys))
        backoffs.append(-np.log(np.maximum(values, 1e-30)).astype(np.float32))
        lower = now
    return Models(languages, grams, costs, contexts, backoffs, -float(np.log(uniform)))


def _by_hash(rows: dict[str, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashes = gram_hashes(codes, n)[::n] if n else np.zeros(len(rows), np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array(list(rows.values()))[order]


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Models | None:
    """Models of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``), or None without any."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    held = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not held:
        return None
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in held.items() for x in (k, min(1.0, docs_per_language / n))]), F.col("lang")
    )
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    fitting = labelled.where(draw < share * 0.75)
    checking = labelled.where((draw >= share * 0.75) & (draw < share))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                codes = letters_of(text.as_py())
                if len(codes):
                    s = codes.tobytes().decode("utf-32-le", "surrogatepass")
                    found.update((lang, g) for g in map("".join, zip(*(s[i:] for i in range(ORDER)))))
            yield pa.RecordBatch.from_pylist(
                [{"lang": k[0], "gram": k[1], "n": n} for k, n in found.items()],
                pa.schema({"lang": pa.string(), "gram": pa.string(), "n": pa.int64()}),
            )

    counts: dict[str, Counter] = {lang: Counter() for lang in held}
    grams = fitting.select("lang", "text").mapInArrow(count, "lang string, gram string, n bigint")
    for r in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["lang"]][r["gram"]] = r["n"]
    counts = {lang: c for lang, c in counts.items() if c}
    if not counts:
        return None
    models = fit(counts)

    scored = identify(checking, models, "lang").where("lang = lang_pred")
    usual = (
        scored.groupBy("lang")
        .agg((F.sum(F.col("cost") * F.col("letters")) / F.sum("letters")).alias("usual"))
        .collect()
    )
    usual = {r["lang"]: r["usual"] for r in usual}
    everywhere = float(np.mean(list(usual.values()))) if usual else models.unseen
    models.usual = np.array([usual.get(lang, everywhere) for lang in models.languages])
    limits = _by_language(models.languages, models.usual, F.col("lang"))
    above = (
        scored.groupBy("lang").agg(F.max((F.col("cost") - limits) * F.sqrt("letters")).alias("above")).collect()
    )
    above = {r["lang"]: max(r["above"], 0.0) for r in above}
    most = max(above.values(), default=models.unseen)
    models.allowed = MARGIN * np.array([above.get(lang, most) for lang in models.languages])
    return models


def _by_language(languages: list[str], values: np.ndarray, lang: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for k, v in zip(languages, values.tolist()) for x in (k, v)]), lang)


def identify(docs: DataFrame, models: Models | None, *carried: str) -> DataFrame:
    """Each document's id and ``carried`` columns with its predicted language.

    ``score`` is the probability of the prediction against the other languages,
    taken from the cost of a typical word's length of text, ``cost`` the
    cross-entropy and ``letters`` the characters that it covers.
    """
    kept = docs.select("doc_id", *carried, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    schema += ", lang_pred string, score double, rejected boolean, cost double, letters bigint"
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = list(judge((t.as_py() for t in batch["text"]), model))
            said = [pa.array(list(c), t) for c, t in zip(zip(*rows), _TYPES)] if rows else [pa.array([], t) for t in _TYPES]
            own = [batch[c] for c in batch.schema.names if c != "text"]
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*own, *said], [*names, "lang_pred", "score", "rejected", "cost", "letters"]
            )

    return kept.mapInArrow(run, schema)


_TYPES = [pa.string(), pa.float64(), pa.bool_(), pa.float64(), pa.int64()]
#: Characters whose cost decides the score, so that it does not saturate with length.
_SCORED_LENGTH = 20


def judge(texts: Iterable[str | None], models: Models | None) -> Iterator[tuple]:
    """Prediction, score, rejection, cross-entropy and length of each whole text."""
    group: list[np.ndarray] = []
    for text in texts:
        group.append(letters_of(text))
        if len(group[-1]) > _AT_ONCE or len(group) == 256:
            yield from _judge(group, models)
            group = []
    if group:
        yield from _judge(group, models)


def _judge(group: list[np.ndarray], models: Models | None) -> Iterator[tuple]:
    if models is None:
        yield from ((UNKNOWN, 0.0, True, None, 0) for _ in group)
        return
    summed = iter(models.costs_of([c for c in group if len(c)])) if any(map(len, group)) else iter(())
    for codes in group:
        if not len(codes):
            yield UNKNOWN, 0.0, True, None, 0
            continue
        n = len(codes) - ORDER + 1
        costs = next(summed) / n
        best = int(np.argmin(costs))
        score = 1 / float(np.exp(-(costs - costs[best]) * min(n, _SCORED_LENGTH)).sum())
        rejected = models.usual is not None and bool(
            costs[best] - models.usual[best] > models.allowed[best] / np.sqrt(n)
        )
        yield models.languages[best], score, rejected, float(costs[best]), n


def keep_identified(docs: DataFrame, models: Models | None) -> DataFrame:
    """The documents whose language is recognised, with the input's columns.

    Rows that share an id, or have none, are judged each by its own text.
    """
    digest = F.sha2("text", 256)
    judged = identify(docs.select("doc_id", "text", digest.alias("text_sha256")), models, "text_sha256")
    rejected = judged.where("rejected").select("doc_id", "text_sha256").distinct()
    return without(docs, rejected, doc_id=F.col("doc_id"), text_sha256=digest)
