"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of a token budget by weight, but never more than a
given multiple of what it holds; what it cannot take is shared among the
others by weight. A source's repetition rate is its target over its size. A
document is emitted ``floor(rate)`` times, and once more with a probability
equal to the fraction, decided by a hash of its id, so reruns agree.

Null sources form one source, ordered last. Null and empty texts have size 0;
they follow their source's rate like any document. A source of size 0 has
target 0 and rate 0. Rows that repeat an id are separate documents with the
same draw. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.llm.storage import stored
from followgraph.llm.text import columns_of, word_count

#: Source rows that may be broadcast to the documents; more sources join by shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``(source, source_size, target, rate)`` from ``(source, size)`` rows.

    Sources in code point order take the weights in turn, repeating. The budget
    is a multiple of all sizes, and ``most`` the multiple of its own size that a
    source can fill. Sources fill up in order of the level (capacity per weight)
    at which they are full, so the common level of those that stay below it is
    found from running sums over one row for each source.
    """
    if most < budget:
        raise ValueError("the budget exceeds what all sources may take")
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("capacity", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("capacity") / F.col("weight"))
    )
    everything = Window.partitionBy()
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    to_share = F.sum("source_size").over(everything) * F.lit(float(budget))
    taken = F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # the level if all sources before this one are full and no others; with more of them taken
    # for full it only falls, so the highest that leaves its own source open is the common one
    levels = sources.withColumn("level", (to_share - taken) / open_weight)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("capacity", F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def plan_mix(docs: DataFrame, seed: int = 42, **shares) -> DataFrame:
    """The documents' columns and ``__mix``: size, source_size, target and number of copies."""
    sizes = docs.select("source", word_count("text").alias("size"))
    rates = stored(source_targets(sizes, **shares), "mix-rates")
    few = rates.count() <= BROADCAST_SOURCES
    rates = rates.select(F.struct(*rates.columns).alias("__rate"))
    joined = docs.join(
        F.broadcast(rates) if few else rates, docs["source"].eqNullSafe(F.col("__rate.source")), "left"
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rate = F.col("__rate.rate")
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    plan = F.struct(
        word_count("text").alias("size"),
        F.col("__rate.source_size").alias("source_size"),
        F.col("__rate.target").alias("target"),
        copies.alias("copies"),
    )
    return joined.select(*columns_of(docs, "__mix"), plan.alias("__mix"))


def mix(docs: DataFrame, seed: int = 42, **shares) -> DataFrame:
    """The documents of the mix, with the input's columns: each one as often as its copies say."""
    planned = plan_mix(docs, seed, **shares).where("__mix.copies > 0")
    copy = F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int")))
    return planned.withColumn("__mix", copy).drop("__mix")
