"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one kind of text. Here every (language, source) group is summed up by
mergeable KLL quantile sketches of a few measures, and a document fails when a measure lies
far beyond the group's upper quantiles. Small groups lean on their language, and small
languages on the whole collection. A hot source costs no more than any other: each task
sends one sketch per group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import computed, stored, table
from carespark.llm.words import WHITE_SPACE, WordHashes, windows

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A group's own limit weighs as much as its documents, the one above it as much as this many.
PRIOR_DOCUMENTS = 200
# How many times the distance from the median to the quantile a value may lie beyond the quantile.
REACH = 3.0
SKETCH_SIZE = 400  # rank error of about 0.7%; exact for smaller groups


class Measure(NamedTuple):
    """A measure in SQL, the upper quantile that its limit starts from, and the least distance that matters."""

    value: str
    quantile: float
    margin: float
    both_sides: bool = False


# One symbol, one repeated line and one repeated run of three words are never held against a text.
MEASURES = {
    "symbols_per_word": Measure("greatest(n_symbols - 1, 0) / n_words", 0.8, 0.05),
    "chars_per_word": Measure("word_chars / n_words", 0.9, 0.25, both_sides=True),
    "dup_line_share": Measure("greatest(n_dup_lines - 1, 0) / n_lines", 0.98, 0.1),
    "repeat_share": Measure("greatest(n_repeat_words - 6, 0) / n_words", 0.98, 0.05),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def text_counts(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    """The values of COUNTS for one whole text; all zero for a null or empty one."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        _, which, times = np.unique(windows(hashes.of(words), 3), return_inverse=True, return_counts=True)
        again = times[which] > 1
        for k in range(3):
            repeated[k : k + len(again)] |= again
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
        len(lines),
    )


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` with the COUNTS of each text in place of ``text``, written once."""

    def counter():
        hashes = WordHashes()
        return lambda text: text_counts(text, hashes)

    return stored(computed(rows, "text", counter, ", ".join(f"{c} long" for c in COUNTS)), "text-counts")


def _limit(sketch: str, measure: Measure, upper: bool) -> Column:
    at = lambda q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
    outer = at(measure.quantile if upper else 1 - measure.quantile)
    return outer + (outer - at(0.5)) * REACH + (measure.margin if upper else -measure.margin)


def thresholds(measures: DataFrame) -> DataFrame:
    """One row per (lang, source) of ``measures``: ``<measure>_low`` and ``<measure>_high``."""
    groups = measures.groupBy("lang", "source").agg(
        F.count("*").alias("size"), *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES)
    )

    def merged(by: list[str], mark: str) -> DataFrame:
        return groups.groupBy(*(F.col(c).alias(f"{mark}_{c}") for c in by)).agg(
            F.sum("size").alias(f"{mark}_size"), *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"{mark}_{m}") for m in MEASURES)
        )

    joined = groups.join(merged(["lang"], "lang"), F.col("lang").eqNullSafe(F.col("lang_lang")), "left").join(
        F.broadcast(merged([], "all")), F.lit(True), "left"  # one row
    )

    def blended(name: str, upper: bool) -> Column:
        limit = _limit(f"all_{name}", MEASURES[name], upper)
        for mark in ("lang_", ""):
            size = F.col(f"{mark}size")
            limit = (size * _limit(mark + name, MEASURES[name], upper) + PRIOR_DOCUMENTS * limit) / (size + PRIOR_DOCUMENTS)
        return limit

    return joined.select(
        F.col("lang").alias("group_lang"),
        F.col("source").alias("group_source"),
        *(blended(m, upper).alias(f"{m}_{end}") for m in MEASURES for end, upper in (("low", False), ("high", True))),
    )


def judged(counts: DataFrame) -> DataFrame:
    """``counts`` (lang, source and COUNTS) with ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    counts = counts.withColumn("base_failed", failed)
    rated = counts.where("NOT base_failed").select("lang", "source", *(F.expr(m.value).alias(name) for name, m in MEASURES.items()))
    # Written, the thresholds have a known size: Spark broadcasts them only while they are small.
    limits = stored(thresholds(rated), "thresholds")
    within = F.lit(True)
    for name, m in MEASURES.items():
        value = F.expr(f"CASE WHEN NOT base_failed THEN {m.value} END")
        within &= value <= F.col(f"{name}_high")
        if m.both_sides:
            within &= value >= F.col(f"{name}_low")
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    kept = F.coalesce(~F.col("base_failed") & within, F.lit(False))
    return counts.join(limits, same, "left").select(*counts.columns, kept.alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """COUNTS, ``base_failed`` and ``kept`` of every document.

    ``base_failed``: under MIN_WORDS words, or over MAX_REPEAT_PERCENT percent of the
    words in 3-word runs that occur again. ``kept``: no base failure and every measure
    within the limits of the document's language and source. Null languages and
    sources form groups of their own; null and empty texts fail the base rules; repeated
    rows are judged one by one; other columns of ``docs`` are ignored.
    """
    rows = judged(measured(docs.select("doc_id", "lang", "source", "text")))
    return rows.select("doc_id", *COUNTS[:5], "base_failed", "kept")


def run_adaptive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of ``documents``."""
    return apply_rules(table(spark, data_dir, "documents"))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that fail; their columns are unchanged.

    Every row carries its own verdict, so null and repeated ids make no difference.
    """
    rows = measured(docs.select(F.struct("*").alias("doc"), "lang", "source", "text"))
    return judged(rows).where("kept").select("doc.*")
