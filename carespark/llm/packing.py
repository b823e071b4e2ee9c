"""Packing documents into training sequences of a fixed length.

Best-two-fit: fill a sequence greedily with the longest pieces that fit, then swap its
shortest piece for the two unpacked ones that fill the widened gap best. Only lengths
matter for this, so the plan is made on the number of pieces of each length: at most
``SEQUENCE`` numbers, however many documents there are. Every sequence of the plan is
repeated as long as pieces of its lengths last, and the pieces then find their places
by their rank among those of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.llm.byte_pairs import loaded, tokenizer_source
from carespark.llm.tables import computed, stored, table

SEQUENCE = 1024
END_OF_DOCUMENT = 2


def fill(counts: np.ndarray) -> tuple[list[int], int]:
    """The lengths of the next sequence, and how often the pieces of ``counts`` allow it.

    Pieces of up to a sixth of a sequence take no part in the swap: they fit into most
    gaps, and the last sequences need them.
    """
    left, room, chosen = counts.copy(), len(counts) - 1, []
    lengths = np.arange(len(counts))

    def longest() -> np.ndarray:
        """For each size, the longest unpacked length up to it (0: none)."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while length := int(longest()[room]):
        times = min(int(left[length]), room // length)
        left[length] -= times
        room -= times * length
        chosen += [length] * times
    if len(chosen) > 1:
        short = chosen[-1]
        gap = room + short
        left[: len(counts) // 6 + 1] = 0
        firsts = np.flatnonzero(left[: gap + 1])
        seconds = longest()[gap - firsts]
        alone = (seconds == firsts) & (left[firsts] < 2)  # the same piece can't fill both places
        below = longest()[np.maximum(np.minimum(firsts - 1, gap - firsts), 0)]
        seconds = np.where(alone, below, seconds)
        sums = np.where(seconds > 0, firsts + seconds, 0)
        if len(sums) and sums.max() > short:
            best = int(sums.argmax())
            chosen[-1:] = [int(firsts[best]), int(seconds[best])]
    used = np.bincount(chosen, minlength=len(counts))
    return chosen, int((counts[used > 0] // used[used > 0]).min())


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces; ``counts[n]`` is the number of pieces of n tokens.

    Rows of (length, first rank, first sequence, pieces of that length in each sequence,
    offset), sorted by length and rank: the pieces of that length from that rank on, up to
    the next row, fill the sequences from the first one on.
    """
    counts, taken, rows, sequence = counts.copy(), np.zeros(len(counts), np.int64), [], 0
    while counts.any():
        chosen, repeats = fill(counts)
        offset = 0
        for length, times in zip(*np.unique(chosen, return_counts=True)):
            rows.append((length, taken[length], sequence, times, offset))
            taken[length] += times * repeats
            counts[length] -= times * repeats
            offset += length * times
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every piece of every document: doc_id, piece, start, length, a checksum and the token ``ids``.

    ``number`` counts the pieces of equal length within a ``block``, the rows of one task.
    Once written, the numbers stay what they are, so that nobody has to sort the pieces.
    """
    source = tokenizer_source(docs.sparkSession, tokenizer)

    def cutter():
        bpe = loaded(source.value)
        block, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE + 1, np.int64)

        def cut(text: str | None):
            ids = np.concatenate([*bpe.encode(text or ""), [END_OF_DOCUMENT]]).astype("<u4")
            first = len(ids) % SEQUENCE or SEQUENCE
            found = []
            for k, end in enumerate(range(first, len(ids) + 1, SEQUENCE)):
                part = ids[max(0, end - SEQUENCE) if k else 0 : end]
                row = (k, end - len(part), len(part), zlib.crc32(part.tobytes()), block, int(seen[len(part)]))
                found.append((*row, part.astype("i4")) if with_ids else row)
                seen[len(part)] += 1
            return (found,)

        return cut

    fields = "piece: int, start: long, length: long, ids_crc32: long, block: int, number: long"
    fields += ", ids: array<int>" if with_ids else ""
    cut = computed(docs.select("doc_id", "text"), "text", cutter, f"cuts array<struct<{fields}>>")
    return cut.select("doc_id", F.inline("cuts"))


def pack(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its checksum, its sequence, its offset there and its token ids.

    A document is its token ids and an end token; one of over SEQUENCE tokens is cut so
    that only its first piece can be short. A null or empty text is the end token alone.
    Repeated rows are packed each on their own; other columns of ``docs`` are ignored.
    Without ``with_ids`` only the plan is made, and no token is written or moved.
    """
    cut = stored(pieces(docs, tokenizer, with_ids), "pieces")
    sizes = cut.groupBy("length", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
    # Written, the table has a known size: Spark broadcasts it only while it is small.
    sizes = stored(sizes, "piece-sizes")
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect():  # at most SEQUENCE rows
        counts[row["length"]] = row["size"]
    places = plan(counts)

    def placed(batches):
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = places[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            sequence, place = np.divmod(rank - at[:, 1], at[:, 3])
            found = [pa.array(at[:, 2] + sequence, pa.int64()), pa.array(at[:, 4] + place * length, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + found, [*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    ranked = cut.join(sizes.select("length", "block", "first"), ["length", "block"]).withColumn(
        "rank", F.col("first") + F.col("number")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    ranked = ranked.select(*columns, "rank")
    schema = ", ".join(f"{n} {kind}" for n, kind in ranked.dtypes[:-1])
    return ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of SEQUENCE tokens, with a checksum for each piece's ids."""
    return pack(table(spark, data_dir, "documents"), with_ids=False)
