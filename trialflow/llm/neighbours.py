"""Nearest neighbours by cosine, from balanced posting lists.

Centroids are fitted on a bounded sample and searched through a graph held in
memory.  Every vector is indexed: it joins the list of its nearest centroid and
those of others nearly as near, so vectors on a boundary are found from either
side.  A query reads the lists whose centroids lie within a ratio of its
nearest one.  Lists that grow large are read in pieces by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import stored

#: Vectors that the centroids are fitted on, at most, and vectors per list.
SAMPLE = 50_000
PER_LIST = 400
MAX_LISTS = 4_096
#: A vector joins up to COPIES lists within JOIN times its nearest distance; a
#: query reads up to a share of all lists within READ times its nearest distance.
COPIES, JOIN = 4, 1.05
READ_SHARE, READ = 0.5, 1.35
#: Vectors that one task compares with a list's queries.
PIECE = 20_000


class CentroidGraph:
    """Unit centroids, each linked to its nearest ones, for greedy search."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : degree + 1]
        # Links to a few fixed far ones keep separate clusters in reach.
        far = np.linspace(0, len(centroids) - 1, min(8, len(centroids))).astype(int)
        self.links = [np.unique(np.concatenate([n, far])) for n in near]

    def search(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids found, and their distances: always
        follow the links of the nearest centroid not yet visited, and stop when
        ``count`` visited ones are all nearer than the rest."""
        nearness = np.full(len(self.centroids), -np.inf)
        nearness[0] = self.centroids[0] @ x
        waiting = nearness.copy()
        visited: list[int] = []
        while (at := int(np.argmax(waiting))) >= 0 and waiting[at] > -np.inf:
            if len(visited) >= count and waiting[at] <= np.partition(nearness[visited], -count)[-count]:
                break
            visited.append(at)
            waiting[at] = -np.inf
            new = self.links[at][nearness[self.links[at]] == -np.inf]
            nearness[new] = waiting[new] = self.centroids[new] @ x
        order = np.argsort(-nearness, kind="stable")[:count]
        order = order[nearness[order] > -np.inf]
        return order, np.sqrt(np.maximum(0, 2 - 2 * nearness[order]))


def balanced_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means whose small clusters move into the largest ones."""
    rng = np.random.default_rng(7)
    centroids = x[rng.choice(len(x), k, replace=False)]
    for turn in range(rounds):
        home = np.concatenate([np.argmax(part @ centroids.T, axis=1) for part in np.array_split(x, max(1, len(x) // 4096))])
        sizes = np.bincount(home, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, x)
        if turn < rounds - 2:
            small, large = np.flatnonzero(sizes < 0.25 * len(x) / k), np.argsort(-sizes, kind="stable")
            for s, big in zip(small, large, strict=False):
                if sizes[big] > 2 * len(x) / k:
                    sums[s] = x[rng.choice(np.flatnonzero(home == big))]
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centroids)
    return centroids


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 5, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``count`` nearest rows to each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score`` (cosine in double
    precision), ties to the smaller key.  A row is no neighbour of itself, but
    rows with the same key or vector are.  Vectors that are null, zero, hold a
    null or non-finite number or have another length than most take no part, nor
    do rows without key.  Queries that find fewer than ``count`` in their lists
    read all lists.
    """
    spark = vectors.sparkSession
    x = F.col("x")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"), F.coalesce(queries, F.lit(False)).alias("asks"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = stored(rows.where(F.col("id").isNotNull() & x.isNotNull()).where(finite).withColumn("row", F.monotonically_increasing_id()), "vectors")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double".replace("vec_id", key)
    if widths is None:
        return spark.createDataFrame([], result)
    rows, total = rows.where(F.size("x") == widths["width"]), widths["count"]

    chosen = rows if total <= SAMPLE else rows.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(1e6 * SAMPLE / total))
    sample = _unit(chosen.select("x").toPandas()["x"])
    lists = int(np.clip(total // PER_LIST, 1, min(MAX_LISTS, len(sample))))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(sample, lists)))
    reads = max(8, int(lists * READ_SHARE))

    def to_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, (unit, asks) in enumerate(zip(_unit(batch["x"]), batch["asks"], strict=True)):
                near, far = graph.value.search(unit, reads if asks else COPIES)
                out += [(i, int(c), False) for c in near[:COPIES][far[:COPIES] <= JOIN * far[0] + 1e-9]]
                if asks:
                    out += [(i, int(c), True) for c in near[far <= READ * far[0] + 1e-9]] if far[0] > 0.5 else [(i, int(c), True) for c in near]
            at, where, asks = (np.array(v) for v in zip(*out, strict=True)) if out else (np.empty(0, int),) * 3
            yield batch.iloc[at][["row", "id", "x"]].assign(list=where, asks=asks.astype(bool))

    placed = stored(rows.mapInPandas(to_lists, "row long, id long, x array<double>, list int, asks boolean"), "posting-lists")

    def search(asked: DataFrame, entries: DataFrame) -> DataFrame:
        """Nearest entries of each list's pieces to the queries that read it."""
        sizes = entries.groupBy("list").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
        sizes = F.broadcast(sizes)  # one row per list, and lists are limited
        entries = entries.join(sizes, "list").select("list", F.pmod(F.xxhash64("row"), F.col("pieces")).cast("int").alias("piece"), "row", "id", "x")
        asked = asked.join(sizes, "list").select(F.col("list").alias("l"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("p"), *(F.col(c).alias(f"q_{c}") for c in ("row", "id", "x")))

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(asked) and len(held):
                held = held.sort_values("id", kind="stable")
                y, ids, own = _unit(held["x"]), held["id"].to_numpy(), held["row"].to_numpy()
                for row, query, unit in zip(asked["q_row"], asked["q_id"], _unit(asked["q_x"]), strict=True):
                    rough = np.where(own == row, -np.inf, y @ unit)
                    least = np.partition(rough, -count)[-count] if len(rough) > count else -2.0
                    near = np.flatnonzero(rough >= max(least - 1e-12, -2.0))
                    # Row by row, so equal vectors get equal scores.
                    score = (y[near] * unit).sum(axis=1)
                    best = np.argsort(-score, kind="stable")[:count]
                    out += [(row, query, own[near[b]], ids[near[b]], score[b]) for b in best]
            return pd.DataFrame(out, columns=["q", "query_id", "row", "id", "score"])

        found = asked.groupBy("l", "p").cogroup(entries.groupBy("list", "piece"))
        return found.applyInPandas(compare, "q long, query_id long, row long, id long, score double")

    entries = placed.where("not asks").drop("asks")
    found = stored(search(placed.where("asks").drop("asks"), entries).distinct(), "near-found")
    found = found.groupBy("q", "query_id", "row", "id").agg(F.max("score").alias("score"))
    counts = found.groupBy(F.col("q").alias("row")).agg(F.count("*").alias("n")).where(F.col("n") >= min(count, total - 1))
    short = rows.where("asks").join(counts, "row", "left_anti").select("row", "id", "x")
    if total > 1 and not short.isEmpty():
        everywhere = short.select("row", "id", "x", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))).alias("list"))
        more = search(everywhere, entries).groupBy("q", "query_id", "row", "id").agg(F.max("score").alias("score"))
        found = found.join(short.select(F.col("row").alias("q")), "q", "left_anti").union(more)
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
