"""Hard negatives: rows of other labels that an anchor finds nearly as similar as its best matches.

Rows are searched in buckets of similar vector length, longest first. To reach a score, a
vector of a bucket must point closely enough in the anchor's direction, and therefore each
of its coordinates must lie in a range. For the anchor's largest coordinates, these ranges
are looked up in sorted lists; only rows in all of them are multiplied out. The score to
reach rises as matches are found.

Anchors are dealt into chunks and rows into strips of a bounded size, and a task searches
one strip for one chunk, bucket by bucket. Neither anchors nor rows are ever held as a whole.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.tables import stored

CHUNK = 1 << 13  # anchors searched for at a time
STRIP = 1 << 13  # rows that a task searches at a time
FOCUS = 4  # coordinates of an anchor that narrow down its candidates
SCALE = 256
SLACK = 1e-9  # room for rounding in the ranges; candidates are scored exactly

SEARCHED = "id long, label int, vector array<long>, length double"
WINDOWS = "array<struct<target: long, low: long, high: long>>"


def comparable(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label``, integer ``vector`` and its ``length`` of ``rows`` (vec_id, label, embedding).

    Components are multiplied by ``scale`` and rounded down, so that scores are exact. Rows
    with a null id, label or vector, or a null or non-finite component, are left out. Of
    rows with the same id, the first by label and vector counts. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    one = whole.groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector"))).alias("row"))
    squares = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return one.select("id", "row.*", F.sqrt(squares).alias("length"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of ``column``; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Bucket:
    """Rows of similar length, with a sorted list for each coordinate that an anchor asks for."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids, self.labels, self.lengths = (rows.column(c).to_numpy() for c in ("id", "label", "length"))
        self.vectors = matrix(rows.column("vector"))
        self.longest = self.lengths.max()
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        if f not in self.lists:
            order = np.argsort(self.directions[:, f])
            self.lists[f] = order, self.directions[order, f]
        return self.lists[f]

    def candidates(self, direction: np.ndarray, focus: np.ndarray, length: float, low: float) -> np.ndarray:
        """Places of all rows that may score ``low`` or more with the anchor of ``length``."""
        most = length * self.longest
        if low > most * (1 + SLACK):
            return np.empty(0, np.int64)
        if low <= 0 or most == 0:  # a short vector reaches a score below zero in any direction
            return np.arange(len(self.ids))
        # The angle to the anchor is at most ``reach``, so the one to each axis differs by no more.
        reach = np.arccos(min(low / most, 1.0)) + SLACK
        ranges = []
        for f in focus[focus < self.vectors.shape[1]]:
            angle = np.arccos(np.clip(direction[f], -1, 1))
            least = np.cos(min(angle + reach, np.pi)) - SLACK
            greatest = np.cos(max(angle - reach, 0.0)) + SLACK
            order, values = self.sorted_list(int(f))
            a, b = np.searchsorted(values, least, "left"), np.searchsorted(values, greatest, "right")
            ranges.append((b - a, a, b, int(f), least, greatest, order))
        if not ranges:
            return np.arange(len(self.ids))
        ranges.sort(key=lambda r: r[0])
        _, a, b, *_, order = ranges[0]
        found = order[a:b]
        for _, _, _, f, least, greatest, _ in ranges[1:]:
            values = self.directions[found, f]
            found = found[(values >= least) & (values <= greatest)]
        return found


class Search:
    """The best ``count`` rows for each score window of each anchor of a chunk."""

    def __init__(self, anchors: pa.RecordBatch, count: int, same_label: bool):
        self.ids, self.labels, self.lengths = (anchors.column(c).to_numpy() for c in ("id", "label", "length"))
        self.vectors = matrix(anchors.column("vector"))
        self.count, self.same_label = count, same_label
        self.windows = [[(w["target"], w["low"], w["high"]) for w in ws] for ws in anchors.column("windows").to_pylist()]
        self.best = [[[] for _ in ws] for ws in self.windows]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.vectors), axis=1, kind="stable")[:, :FOCUS]

    def visit(self, bucket: Bucket) -> None:
        width = min(self.vectors.shape[1], bucket.vectors.shape[1])
        exact = float(self.lengths.max() * bucket.longest) < 2**53  # doubles hold all sums
        for i, windows in enumerate(self.windows):
            if not windows:
                continue
            lows = [b[-1][0] if len(b) == self.count else low for (_, low, _), b in zip(windows, self.best[i])]
            at = bucket.candidates(self.directions[i], self.focus[i], float(self.lengths[i]), min(lows))
            at = at[((bucket.labels[at] == self.labels[i]) == self.same_label) & (bucket.ids[at] != self.ids[i])]
            vectors, anchor = bucket.vectors[at, :width], self.vectors[i, :width]
            if exact:
                scores = (vectors @ anchor).astype(np.int64)
            else:
                scores = np.array([sum(map(int.__mul__, map(int, v), map(int, anchor))) for v in vectors], np.int64)
            for k, (_, _, high) in enumerate(windows):
                fits = np.flatnonzero((scores >= lows[k]) & (scores <= high))
                if len(fits):
                    first = fits[np.lexsort((bucket.ids[at[fits]], -scores[fits]))[: self.count]]
                    found = [(int(scores[j]), int(bucket.ids[at[j]])) for j in first]
                    self.best[i][k] = sorted(self.best[i][k] + found, key=lambda m: (-m[0], m[1]))[: self.count]

    def result(self) -> pa.RecordBatch:
        rows = [
            (int(anchor), target, match, score)
            for anchor, windows, best in zip(self.ids, self.windows, self.best)
            for (target, _, _), matches in zip(windows, best)
            for score, match in matches
        ]
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "target", "id", "score"])


def best_in_windows(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each anchor and window, the ``count`` rows of highest score between its low and high.

    ``anchors`` has the columns of ``rows`` and ``windows``. Only rows of the anchor's label,
    or of any other, are searched. Ties go to the smaller id. Returns anchor, target, rank,
    id and score.
    """
    chunks = anchors.count() // CHUNK + 1
    strips = rows.count() // STRIP + 1
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    columns = ["id", "label", "vector", "length"]
    sought = anchors.select(dealt(chunks).alias("chunk"), every(strips).alias("strip"), F.lit(0).alias("part"), *columns, "windows")
    searched = rows.select(
        every(chunks).alias("chunk"), dealt(strips).alias("strip"), F.lit(1).alias("part"), *columns, F.lit(None).cast(WINDOWS).alias("windows")
    )

    def slices(batches):
        """The rows of each batch, cut where a chunk, strip or part ends."""
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("chunk", "strip", "part")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield tuple(keys[a].tolist()), batch.slice(a, b - a)

    def search(batches):
        for _, parts in groupby(slices(batches), key=lambda s: s[0][:2]):
            task = None
            for part, found in groupby(parts, key=lambda s: s[0][2]):
                if part == 0:
                    sought = pa.Table.from_batches([b for _, b in found]).combine_chunks().to_batches()[0]
                    task = Search(sought, count, same_label)
                elif task is not None:
                    for _, rows in found:
                        task.visit(Bucket(rows))
            if task is not None:
                yield task.result()

    order = F.row_number().over(Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id"))
    return (
        sought.union(searched)
        .repartition("chunk", "strip")
        .sortWithinPartitions("chunk", "strip", "part", F.desc("length"))
        .mapInArrow(search, "anchor long, target long, id long, score long")
        .withColumn("rank", order)
        .where(F.col("rank") <= count)
        .select("anchor", "target", "rank", "id", "score")
    )


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE
) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds, by inner product; see ``comparable`` for the rows.

    An anchor's positives are its best ``positives`` rows of the same label. For each, the
    ``negatives`` best rows of other labels are returned whose score is at least
    ``least_percent`` of the positive's and not above it. Ties go to the smaller id.
    Vectors of different sizes compare as if the shorter one went on with zeros. Scores must
    fit a long.
    """
    known = stored(comparable(rows, scale), "vectors")
    chosen = known.where(anchors)
    everything = F.expr(f"array(struct(0L AS target, {-2**63 + 1}L AS low, {2**63 - 1}L AS high))")
    found = stored(best_in_windows(chosen.withColumn("windows", everything), known, positives, True), "positives")
    low = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = found.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("id").alias("target"), low.alias("low"), F.col("score").alias("high"))).alias("windows")
    )
    best = best_in_windows(chosen.join(windows, "id"), known, negatives, False)
    scores = found.select("anchor", F.col("id").alias("target"), F.col("score").alias("positive_score"))
    return best.join(scores, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("target").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
