"""Text quality from compression: does a text look more like good or like bad examples?

One Zstandard dictionary is built from texts labelled good and one from texts labelled
bad. A text is compressed with each; the difference of the two sizes over their sum is
turned into the probability of the label "good" by a logistic curve.
"""

from __future__ import annotations

import math

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import computed, table

# The classifier is fitted on at most so many labelled documents, an even half of them
# for the dictionaries and the rest for the curve.
MAX_LABELLED = 8000
# Of each of them, at most so many passages spread over the text. Scores read whole texts.
MAX_PASSAGES = 16
# Texts are compressed in passages of this many bytes: what a passage has in common with
# the dictionary counts everywhere in a long text, not only at its start.
PASSAGE = 512
DICTIONARY_BYTES = 65536
LEVEL = 3


def passages(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PASSAGE] for i in range(0, len(data), PASSAGE)]


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(samples))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [samples[i] for i in order]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples[i] for i in order)[:DICTIONARY_BYTES]


class SizeDifference:
    """(bytes with the bad dictionary - bytes with the good one) / their sum."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            data = zstandard.ZstdCompressionDict(content)
            data.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

    def __call__(self, parts: list[bytes]) -> float:
        good, bad = (sum(len(c.compress(p)) for p in parts) for c in self.compressors)
        return (bad - good) / (bad + good) if parts else 0.0


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton steps with a light penalty."""
    x = np.column_stack([values, np.ones_like(values)])
    weights = np.zeros(2)
    penalty = np.array([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights += np.clip(np.linalg.solve(curvature, gradient), -20, 20)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, float, float]:
    """The two dictionaries and the curve, from labelled documents (quality 1: good, 0: bad)."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where("quality IN (0, 1)")  # contradictory labels teach nothing
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )

    def spread(text: str | None):
        parts = passages(text)
        step = max(1, -(-len(parts) // MAX_PASSAGES))
        return (parts[::step],)

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = sorted(computed(texts, "text", lambda: spread, "parts array<binary>").collect())
    samples = [(int(r["quality"]), [bytes(p) for p in r["parts"]]) for r in rows]
    good, bad = (dictionary([p for q, parts in samples[::2] if q == label for p in parts]) for label in (1, 0))
    rest = samples[1::2]
    if not good or not bad or not rest:
        share = (sum(q for q, _ in samples) + 1) / (len(samples) + 2)
        return good, bad, 0.0, math.log(share / (1 - share))
    difference = SizeDifference(good, bad)
    values = np.array([difference(parts) for _, parts in rest])
    return good, bad, *fit_curve(values, np.array([q for q, _ in rest], float))


def score(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the probability of the label "good" in place of ``text``.

    Null and empty texts have no size difference and get the curve's value at zero.
    Without labels of both kinds every document gets the share of good labels.
    """
    good, bad, slope, intercept = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast((good, bad))

    def scorer():
        difference = SizeDifference(*shared.value)
        return lambda text: (
            1 / (1 + math.exp(-max(-30.0, min(30.0, slope * difference(passages(text)) + intercept)))),
        )

    return computed(docs, "text", scorer, f"{column} double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the classifier."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def known_labels(labels: DataFrame) -> DataFrame:
    """The labels that the classifier may learn from."""
    return labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every document."""
    rated = score(docs.select("doc_id", "text"), known_labels(labels))
    return rated.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def run_compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of ``documents``, learnt from ``labels``."""
    return scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows judged bad; their columns are unchanged.

    Every row carries its own score, so null and repeated ids make no difference.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    return score(rows, known_labels(labels)).where("score >= 0.5").select("doc.*")
