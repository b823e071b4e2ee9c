"""Spelling variants: words of a corpus that are one edit away from a much more frequent word.

Every word, ended by a terminator, is written in all its rotations. Two words that differ
in one replaced character have rotations which differ in their last character only; a word
with one more character has a rotation which is a rotation of the other word and one
character. Sorted, such rotations stand next to each other in a group that shares all
but the last character. A group holds a word for each last character at most, so its size
is bounded by the alphabet, however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.tables import stored

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
TIMES = 5  # how much more frequent than its variants a form is
END = "\n"  # terminator, before every letter
HELD_WORDS = 400_000  # distinct words that a task counts before it passes them on
ROWS = 10_000  # rows of a batch


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number ``n`` in all texts, only A-Z lower-cased; a null text has no words."""
    pattern = re.compile(WORD)

    def count(batches):
        held = Counter()

        def batch():
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for texts in batches:
            for text in texts.column(0):
                # Lower-casing bytes touches A-Z only.
                lower = (text.as_py() or "").encode().lower().decode()
                held.update(w for w in pattern.findall(lower) if len(w) >= least_length)
                if len(held) >= HELD_WORDS:
                    yield batch()
        yield batch()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """A row for each rotation of each of ``words`` (word, n): without (``shared``) and with its last character.

    Whole rotations have no ``last`` one: they share their group with words that are one
    character longer. Of a run of equal letters only the first makes a word ``longer``,
    since without any of them the word is the same.
    """

    def rotate(batches):
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for i in range(len(word) + 1):
                    rows.append((word[i:] + END + word[:i], "", False, word, n))
                for i, letter in enumerate(word):
                    rows.append((word[i + 1 :] + END + word[:i], letter, i == 0 or word[i - 1] != letter, word, n))
            for start in range(0, len(rows), ROWS):
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows[start : start + ROWS]))], names)

    names = ["shared", "last", "longer", "word", "n"]
    return words.select("word", "n").mapInArrow(rotate, "shared string, last string, longer boolean, word string, n long")


def neighbours(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n) with any: ``n_near`` words one edit away, and the most frequent of them.

    Of equally frequent ones, the first in code-point order counts. An edit inserts,
    deletes or replaces one code point.
    """

    def scan(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = [row[1:] for row in group]  # no two share their last character
            for last, longer, word, _ in members if len(members) > 1 else ():
                near = [(-n, w) for other, long, w, n in members if w != word and ((last and other) or (longer or long))]
                if near:
                    best = min(near)
                    out.append((word, len(near), -best[0], best[1]))
            if len(out) >= ROWS:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    def batch(rows):
        return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["word", "near", "n", "other"])

    groups = rotations(words).repartition("shared").sortWithinPartitions("shared", "last")
    found = groups.mapInArrow(scan, "word string, near long, n long, other string")
    best = F.min(F.struct((-F.col("n")).alias("n"), "other"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.other").alias("nearest"), (-F.col("best.n")).alias("nearest_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``forms`` (word, form).

    Every round doubles how far each word looks ahead. Forms lead to ever more frequent
    words, so that there are no circles and few rounds.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left"), "roots")
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES
) -> DataFrame:
    """Each frequent enough word with its ``form`` and the ``root`` that following forms leads to.

    The form is the most frequent word one edit away (the first in code-point order, if
    several are), if it is at least ``times`` as frequent as the word; else null, and the
    word is its own root. Words are runs of letters, with A-Z lower-cased. Null and empty
    texts have none; repeated rows count again; other columns of ``docs`` are ignored.
    """
    words = stored(word_counts(docs, least_length, least_count), "words")
    near = words.join(neighbours(words), "word", "left")
    is_form = F.col("nearest_n") >= times * F.col("n")
    near = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("nearest")).alias("form"),
            F.when(is_form, F.col("nearest_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
