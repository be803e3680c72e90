"""Ready-to-run queries of the language-model operators.

Every function takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``,
and covers all rows and whole texts of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import (
    bpe,
    exact_dedup,
    langid,
    line_dedup,
    mixing,
    periodic,
    quality,
    simhash,
    unit_dedup,
    url_filter,
    warc,
    whitening,
)
from followgraph.session import scratch_path
from followgraph.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> str:
    """The production vocabulary, from ``folder`` or the one named by ``TOKENIZER_DIR``."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the text decoded from them."""
    words = vocabulary()
    tokens = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), words)
    told = tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return bpe.decode(told, words).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact_dedup.find_copies(read_table(spark, root, "documents"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failure bits and verdict under the newest policy."""
    rows = quality.ledger(read_table(spark, root, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.keeps("base")).alias("base_failed"),
        quality.keeps("v1").alias("kept"),
        "failed",
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the lines that an earlier line makes redundant, up to small edits."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that an earlier document has already, as a span of the original text."""
    return unit_dedup.repeated_spans(read_table(spark, root, "documents"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it reaches over near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as deduplicated archives, then report each record as read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path, date="2026-01-01T00:00:00Z")
    return warc.resolve_revisits(warc.read_archives(spark, path))


def train_languages(docs: DataFrame) -> langid.Models | None:
    """Models from the labelled documents outside the held-out third."""
    return langid.train(docs.where(~held_out()))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out from the training."""
    docs = read_table(spark, root, "documents")
    found = langid.identify(docs, train_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each document's share in a mix of all sources at their target weights."""
    planned = mixing.plan_mix(read_table(spark, root, "documents"))
    return planned.select(
        "doc_id",
        "__mix.size",
        "__mix.source_size",
        "__mix.target",
        (F.col("__mix.copies") * F.col("__mix.size")).alias("taken"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the leading components of all distinct ones, scaled to unit variance; one row per component."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whitening.quantised("embedding").alias("x"))
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    each = whitening.apply(vectors, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null beyond 64 bits
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


#: Which sites to crawl: all of ``net`` is left out but for one English section, and one German section of ``com``.
SITE_RULES = [
    url_filter.site_rule("block", "net"),
    url_filter.site_rule("allow", "example.net", "/en/"),
    url_filter.site_rule("block", "example.com", "/de/"),
    url_filter.site_rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host and path, the site rule that decides about it, and the verdict."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge(pages, SITE_RULES).select("page_id", "judged.*")


def periodic_summary(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic.collapse(docs.select("doc_id", "text"))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = found.withColumn("best", F.array_min(ranked))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
