"""One-dimensional k-means (Lloyd's algorithm) from supplied starting centres.

Points are first collapsed to ``(value, weight)``: follower counts repeat a
lot, so the per-round work runs over distinct values only. Each round assigns
every value to its nearest centre (the smaller on a tie) with a JVM-side fold
over the centre array, then one aggregate yields each cluster's mean, size and
squared error. Only the k cluster rows reach the driver per round; a centre
without points vanishes and equal centres merge, so k can only shrink.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import cut_lineage

MAX_CENTRES = 100_000


def nearest_centre(value: Column, centres: list[float]) -> Column:
    """The centre nearest to ``value``; on a tie the smaller (centres ascending)."""
    arr = F.array(*[F.lit(float(c)) for c in sorted(centres)])
    return F.aggregate(
        arr,
        F.element_at(arr, 1),
        lambda best, c: F.when(F.abs(value - c) < F.abs(value - best), c).otherwise(best),
    )


@dataclass
class KMeansRound:
    iteration: int
    clusters: list[tuple[float, int]]  # (centroid, size), ascending
    sse: float


@dataclass
class KMeansRun:
    rounds: list[KMeansRound] = field(default_factory=list)

    def rows(self) -> list[tuple[int, float, int, float]]:
        return [(r.iteration, c, s, r.sse) for r in self.rounds for c, s in r.clusters]

    def to_df(self, spark) -> DataFrame:
        return spark.createDataFrame(
            self.rows(), "iteration int, centroid double, size bigint, sse double"
        )

    def final_centres(self) -> list[float]:
        return [c for c, _ in self.rounds[-1].clusters]


def weighted_points(points: DataFrame, column: str = "value") -> DataFrame:
    """``(value, weight)``: distinct point values with their multiplicity, checkpointed."""
    return cut_lineage(
        points.groupBy(F.col(column).cast("double").alias("value")).agg(
            F.count(F.lit(1)).alias("weight")
        )
    )


def kmeans_round(wpoints: DataFrame, centres: list[float], iteration: int) -> KMeansRound:
    if len(centres) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres")
    old = nearest_centre(F.col("value"), centres)
    stats = (
        wpoints.withColumn("old", old)
        .groupBy("old")
        .agg(
            (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("centroid"),
            F.sum("weight").alias("size"),
            F.round(F.lit(100.0) * F.sum(F.col("weight") * F.pow(F.col("value") - F.col("old"), 2)))
            .alias("sse100"),
        )
        .orderBy("centroid")
        .collect()
    )
    clusters = [(float(r.centroid), int(r.size)) for r in stats]
    sse = sum(float(r.sse100) for r in stats) / 100.0
    return KMeansRound(iteration, clusters, sse)


def kmeans_1d(
    points: DataFrame,
    centres: list[float],
    iterations: int = 11,
    tol: float | None = None,
    column: str = "value",
    start_iteration: int = 0,
    on_round=None,
) -> KMeansRun:
    """Run rounds ``start_iteration`` .. ``iterations - 1`` from ``centres``.

    With ``tol`` the run stops after a round whose sorted centres each moved by
    at most ``tol`` from the previous round's (same number of centres). The
    optional ``on_round(round)`` callback lets jobs persist each round.
    """
    if not centres:
        raise ValueError("k-means needs at least one starting centre")
    wpoints = weighted_points(points, column)
    current = sorted(set(float(c) for c in centres))
    run = KMeansRun()
    prev: list[float] | None = None
    for it in range(start_iteration, iterations):
        rnd = kmeans_round(wpoints, current, it)
        run.rounds.append(rnd)
        if on_round is not None:
            on_round(rnd)
        nxt = [c for c, _ in rnd.clusters]
        if not nxt:
            break
        if tol is not None and prev is not None and len(prev) == len(nxt):
            if all(abs(a - b) <= tol for a, b in zip(sorted(prev), sorted(nxt))):
                break
        prev = nxt
        current = nxt
    return run


#: Rounds of drawing candidates, and candidates drawn in each for every centre wanted.
DRAWS, CANDIDATES = 5, 20


def choose_centres(points: DataFrame, k: int, column: str = "value", seed: int = 0) -> list[float]:
    """Up to ``k`` starting centres among the points' values, close to the best division into ``k`` groups.

    Each round draws about ``CANDIDATES * k`` values, each with a chance in proportion to its
    points' squared distances from the candidates so far, so far-off groups are hit early.
    Candidates then stand for the points nearest to them, and these few weighted values are
    divided in the best way. The same seed gives the same centres.
    """
    wpoints = weighted_points(points, column)
    first = wpoints.orderBy("value").limit(k + 1).collect()
    found = {r.value for r in first}
    if len(found) <= k:
        return sorted(found)
    found = {first[0].value}
    for draw in range(DRAWS):
        off = F.col("weight") * F.pow(F.col("value") - nearest_centre(F.col("value"), list(found)), 2)
        far = wpoints.select("value", off.alias("off"))
        total = far.agg(F.sum("off")).collect()[0][0]
        if not total:
            break
        chance = F.pmod(F.xxhash64("value", F.lit(seed), F.lit(draw)), F.lit(1 << 40)) / (1 << 40)
        drawn = far.where(chance * total < F.col("off") * (CANDIDATES * k)).select("value")
        found |= {r.value for r in drawn.collect()}
    held = wpoints.groupBy(nearest_centre(F.col("value"), list(found)).alias("value")).agg(F.sum("weight").alias("weight"))
    return divided(sorted((r.value, r.weight) for r in held.collect()), k)


def divided(held: list[tuple[float, int]], k: int) -> list[float]:
    """The middle value of each of the ``k`` groups with the least squared error, from sorted weighted values."""
    values, weight = (np.array(c, dtype=float) for c in zip(*held))
    value = values - values.mean()
    sums = [np.concatenate([[0.0], np.cumsum(weight * value**p)]) for p in range(3)]

    def error(start: np.ndarray, end: int) -> np.ndarray:
        w, v, v2 = (s[end] - s[start] for s in sums)
        return v2 - v * v / w

    least, cuts = np.array([np.inf] * (len(value) + 1)), []
    least[0] = 0.0
    for _ in range(min(k, len(value))):
        after, cut = np.full(len(value) + 1, np.inf), np.zeros(len(value) + 1, int)
        for end in range(1, len(value) + 1):
            errors = least[:end] + error(np.arange(end), end)
            cut[end] = int(errors.argmin())
            after[end] = errors[cut[end]]
        least = after
        cuts.append(cut)
    end, centres = len(value), []
    for cut in reversed(cuts):
        start = cut[end]
        mean = (sums[1][end] - sums[1][start]) / (sums[0][end] - sums[0][start])
        centres.append(float(values[start + np.abs(value[start:end] - mean).argmin()]))
        end = start
    return sorted(centres)


def assign_clusters(points: DataFrame, centres: list[float], column: str = "value") -> DataFrame:
    """Adds ``centroid``: the nearest of ``centres`` to ``column`` (smaller on a tie)."""
    return points.withColumn("centroid", nearest_centre(F.col(column).cast("double"), centres))
