"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
the last one their token ids. ``run`` writes every stage's result to the shared
folder and gives the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.llm import bpe, exact_dedup, langid, mixing, simhash
from followgraph.llm.queries import train_languages, vocabulary
from followgraph.llm.storage import stored
from followgraph.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return langid.keep_identified(docs, train_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with token ids in place of their text."""
    return bpe.encode(docs, vocabulary())


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenisation", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
