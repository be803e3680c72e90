"""Joins that stay balanced when one key holds a large share of the rows.

A follower graph has celebrity accounts: one followee can own a tenth or more
of all edges. A plain hash join sends every row of that key to one task. The
helpers here find such hot keys with one partial aggregate, split the big
side's rows of each hot key over several salt buckets and copy the matching
rows of the other side into every bucket. Keys below the threshold keep salt 0
and join exactly as before.

The hot-key table is small by construction: a key is hot only when it holds
more than ``1 / (4 * partitions)`` of the rows, so at most ``4 * partitions``
keys qualify. It is broadcast; nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import cut_lineage, shuffle_partitions

_SALT = "__salt"
_BUCKETS = "__buckets"


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``(key, __buckets)`` for keys holding more rows than one task should take.

    The number of buckets grows with the key's share so that each bucket holds
    about as many rows as an average task.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    counts = df.groupBy(F.col(key).alias(key)).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    per_task = F.greatest(F.lit(1.0), total / F.lit(parts))
    return (
        counts.where(F.col("__n") * F.lit(4 * parts) > total)
        .select(
            F.col(key),
            F.ceil(F.col("__n") / per_task).cast("int").alias(_BUCKETS),
        )
        .where(F.col(_BUCKETS) > 1)
    )


def skew_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Equi-join ``big.big_key = small.small_key`` with hot keys of ``big`` salted.

    ``big`` is the side whose keys may be heavy; rows of a hot key are spread by
    a deterministic hash of the whole row, so recomputing a lost task gives the
    same buckets. ``small`` rows of a hot key are copied once per bucket. Only
    ``inner`` and ``left`` (keep unmatched ``big`` rows) are supported. ``hint``
    names the join that Spark should use, such as ``merge``. The result holds the columns of both sides (``small_key`` included).
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    hot = hot if hot is not None else hot_keys(big, big_key)
    hot_b = F.broadcast(hot.withColumnRenamed(big_key, "__hot_key"))

    big_cols = [F.col(c) for c in big.columns]
    salted_big = (
        big.join(hot_b, F.col(big_key) == F.col("__hot_key"), "left")
        .withColumn(
            _SALT,
            F.when(
                F.col(_BUCKETS).isNotNull(),
                F.pmod(F.xxhash64(*big_cols), F.col(_BUCKETS)).cast("int"),
            ).otherwise(F.lit(0)),
        )
        .drop("__hot_key", _BUCKETS)
    )
    salted_small = (
        small.join(hot_b, F.col(small_key) == F.col("__hot_key"), "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(
                    F.col(_BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(_BUCKETS) - 1)
                ).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("__hot_key", _BUCKETS)
        .withColumnRenamed(_SALT, "__salt_r")
    )
    if hint:
        salted_small = salted_small.hint(hint)
    cond: Column = (F.col(big_key) == F.col(small_key)) & (F.col(_SALT) == F.col("__salt_r"))
    return salted_big.join(salted_small, cond, how).drop(_SALT, "__salt_r")


def grid_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hint: str | None = None) -> DataFrame:
    """Inner equi-join whose hot keys are found by the rows they yield, not those they hold.

    A key with ``l`` rows on one side and ``r`` on the other yields ``l * r`` rows,
    which can be far too many for one task although neither side is large. Such a
    key is laid out as a grid: the left rows are dealt over its rows, the right
    rows over its columns, and each cell joins one share of either side. A cell
    yields about as many rows as an average task. At most ``partitions`` keys
    yield more than an average task, so their table is broadcast.
    """
    parts = shuffle_partitions(left.sparkSession)
    held = left.groupBy(F.col(left_key).alias("__hot")).agg(F.count(F.lit(1)).alias("__l"))
    met = right.groupBy(F.col(right_key).alias("__met")).agg(F.count(F.lit(1)).alias("__r"))
    yields = cut_lineage(
        held.join(met, F.col("__hot") == F.col("__met")).select(
            "__hot", "__l", "__r", (F.col("__l").cast("double") * F.col("__r")).alias("__yield")
        )
    )
    per_task = yields.agg(F.sum("__yield") / parts).scalar()
    edge = F.greatest(F.lit(1.0), F.sqrt(per_task))
    hot = F.broadcast(
        yields.where(F.col("__yield") > per_task).select(
            "__hot", F.ceil(F.col("__l") / edge).alias("__down"), F.ceil(F.col("__r") / edge).alias("__across")
        )
    )

    def dealt(side: DataFrame, key: str, own: str, other: str, cell: tuple[str, str]) -> DataFrame:
        row = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1)))
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1))
        marked = side.join(hot, F.col(key) == F.col("__hot"), "left")
        return marked.select(*side.columns, row.alias(cell[0]), copies.alias(cell[1]))

    down = dealt(left, left_key, "__down", "__across", ("__row", "__column"))
    across = dealt(right, right_key, "__across", "__down", ("__column_r", "__row_r"))
    same = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("__row") == F.col("__row_r"))
        & (F.col("__column") == F.col("__column_r"))
    )
    return down.join(across.hint(hint) if hint else across, same).drop("__row", "__column", "__row_r", "__column_r")
