"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with a small codebook. A pair of
centroids is a cell, so two codebooks of K centroids make K * K fine cells. A query visits
cells from the nearest on, by the summed distance of both halves, until they hold enough
vectors; these are ranked by their exact inner products.

Equal vectors are one entry with its smallest ids, so a very common vector is scored once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.llm.tables import may_be_sampled, stored, table

# The codebooks are fitted on at most so many vectors; every vector is indexed.
SAMPLE = 20_000
CENTROIDS = 16  # in each half's codebook; more of them pay off for clearly clustered vectors
ROUNDS = 12
# Queries visit as large a share of the entries as finds this part of the true neighbours
# of TRIALS vectors of the sample.
RECALL = 0.96
TRIALS = 300
# Members and queries of a cell are compared in parts of about this size.
PART = 4096


def valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector of the rows that take part, each once.

    Left out are null ids, vectors that are null, empty, zero or hold null or non-finite
    components, and vectors whose length isn't the most common one.
    """
    finite = "coalesce(forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')), false)"
    real = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(f"id IS NOT NULL AND {finite} AND exists(vector, x -> x <> 0)")
        .distinct()
    )
    length = real.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return real.where(F.size("vector") == (length["length"] if length else 0))


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """K-means centroids."""
    rng = np.random.default_rng(0)
    centroids = points[rng.permutation(len(points))[:size]]
    for _ in range(ROUNDS):
        nearest = quantise(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) / 2 - points @ centroids.T).argmin(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are the distances of the query's halves to the centroids. A heap
    holds the next pairs: (i, j) opens (i + 1, j), and (0, j) also opens (0, j + 1).
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    first, second = first[rows].tolist(), second[columns].tolist()
    heap, cells, found = [(first[0] + second[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        if i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[j], i + 1, j))
        if i == 0 and j + 1 < len(second):
            heapq.heappush(heap, (first[0] + second[j + 1], 0, j + 1))
    return cells


def needed_share(points: np.ndarray, books: list[np.ndarray], count: int) -> float:
    """Share of the nearest entries, by summed distance, that holds RECALL of the true neighbours."""
    half = points.shape[1] - books[1].shape[1]
    first, second = (quantise(part, book) for part, book in zip((points[:, :half], points[:, half:]), books))
    shares = []
    for k, query in enumerate(points[:TRIALS]):
        scores = points @ query
        scores[k] = -np.inf
        near = np.argsort(-scores)[: min(count, len(points) - 1)]
        distance = -(books[0] @ query[:half])[first] - (books[1] @ query[half:])[second]
        shares.append(np.searchsorted(np.sort(distance), distance[near], "right") / len(points))
    return float(np.quantile(np.concatenate(shares), RECALL)) if len(points) > 1 else 1.0


def _best(queries: pd.DataFrame, members: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best members for each query of one part of a cell."""
    if queries.empty or members.empty:
        return pd.DataFrame(columns=["query", "entry", "score"])
    members = members.sort_values("entry")
    entries, vectors = members["entry"].to_numpy(), np.stack(members["vector"])
    found = []
    for start in range(0, len(queries), 512):
        some = queries.iloc[start : start + 512]
        scores = np.stack(some["vector"]) @ vectors.T
        order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        found.append(
            pd.DataFrame(
                {
                    "query": np.repeat(some["query"].to_numpy(), order.shape[1]),
                    "entry": entries[order].ravel(),
                    "score": np.take_along_axis(scores, order, 1).ravel(),
                }
            )
        )
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each row of ``queries`` (both id, vector, as from ``valid``).

    Gives query_id, rank from 1, vec_id and score, nearest first and ties to the smaller id.
    A query's own id is no candidate. With fewer candidates than ``count``, all are returned.
    """
    spark = vectors.sparkSession
    entries = stored(vectors.groupBy("vector").agg(F.min("id").alias("entry")), "vector-entries")
    total = entries.count()
    place = F.xxhash64("entry")
    sample = entries.where(may_be_sampled(place, SAMPLE, total)).orderBy(place, "entry").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.array([r["vector"] for r in sample])
    half = (points.shape[1] + 1) // 2
    books = [codebook(part, CENTROIDS) for part in (points[:, :half], points[:, half:])]
    width = len(books[1])

    def place(batches):
        for batch in batches:
            if len(batch):
                both = np.stack(batch["vector"])
                batch["cell"] = quantise(both[:, :half], books[0]) * width + quantise(both[:, half:], books[1])
                yield batch

    index = stored(entries.mapInPandas(place, "vector array<double>, entry long, cell long"), "vector-cells")
    sizes = np.zeros(len(books[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most CENTROIDS squared
        sizes[row["cell"]] = row["count"]
    wanted = max(10 * count, round(needed_share(points, books, count) * total))

    def visit(batches):
        for batch in batches:
            if len(batch):
                both = np.stack(batch["vector"])
                first, second = -both[:, :half] @ books[0].T, -both[:, half:] @ books[1].T
                batch["cells"] = [nearest_cells(a, b, sizes, wanted) for a, b in zip(first, second)]
                yield batch[["query", "vector", "cells"]]

    asked = queries.join(entries, "vector").select("id", F.col("entry").alias("query"))
    asked = stored(asked, "vector-queries")
    distinct = entries.withColumnRenamed("entry", "query").join(asked.select("query").distinct(), "query")
    visits = stored(
        distinct.select("query", "vector")
        .mapInPandas(visit, "query long, vector array<double>, cells array<long>")
        .select("query", "vector", F.explode("cells").alias("cell")),
        "cell-visits",
    )
    # Every part of a cell's queries meets every part of its members.
    parts = index.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("members")).join(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("queries")), "cell"
    )
    left = (
        visits.join(parts, "cell")
        .withColumn("q", F.expr("pmod(xxhash64(query), queries)"))
        .withColumn("m", F.explode(F.expr("sequence(0L, members - 1)")))
    )
    right = (
        index.join(parts, "cell")
        .withColumn("m", F.expr("pmod(xxhash64(entry), members)"))
        .withColumn("q", F.explode(F.expr("sequence(0L, queries - 1)")))
    )
    key = ["cell", "q", "m"]
    scored = (
        left.select(*key, "query", "vector")
        .groupBy(*key)
        .cogroup(right.select(*key, "entry", "vector").groupBy(*key))
        .applyInPandas(lambda q, m: _best(q, m, count + 1), "query long, entry long, score double")
    )

    def first(df: DataFrame, by: str, order: list, rows: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= rows)

    # One more than asked for, since a query may find itself.
    best = first(scored, "query", [F.desc("score"), "entry"], count + 1).drop("rank")
    ids = first(vectors.join(entries, "vector").select("entry", "id"), "entry", ["id"], count + 1).drop("rank")
    near = best.join(ids, "entry").select("query", F.col("id").alias("vec_id"), "score")
    near = first(near, "query", [F.desc("score"), "vec_id"], count + 1).drop("rank")
    pairs = asked.select(F.col("id").alias("query_id"), "query").join(near, "query").where("query_id <> vec_id")
    return first(pairs, "query_id", [F.desc("score"), "vec_id"], count).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every one whose vec_id is divisible by 20."""
    vectors = stored(valid(table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest(vectors, vectors.where("id % 20 = 0"), 20)
