import zlib

import numpy as np

from carespark.llm import byte_pairs, packing
from tests.llm.cases import documents, no_documents, odd_texts, words


def test_fill_swaps_the_shortest_piece_for_two():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = [1, 1, 2]
    assert sorted(packing.fill(counts)[0]) == [2, 2, 6]  # greedy would stop at 6 + 3
    counts[2] = 1
    assert sorted(packing.fill(counts)[0]) == [3, 6]  # one piece can't be used twice


def best_fit_decreasing(counts):
    """Sequences that the longest piece first, each into the fullest sequence with room, would take."""
    size = len(counts) - 1
    free, sequences = np.zeros(size + 1, np.int64), 0
    for length in np.repeat(np.arange(size + 1), counts)[::-1]:
        fitting = np.flatnonzero(free[length:])
        if len(fitting):
            free[length + fitting[0]] -= 1
            free[fitting[0]] += 1
        else:
            sequences += 1
            free[size - length] += 1
    return sequences


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(4)
    for _ in range(20):
        counts = np.bincount(rng.integers(1, 65, rng.integers(1, 3000)), minlength=65)
        room = {}
        rows = packing.plan(counts)
        for row, after in zip(rows, [*rows[1:], [0] * 5]):
            length, first, sequence, times, offset = map(int, row)
            last = int(after[1]) if after[0] == length else int(counts[length])
            for rank in range(last - first):
                place = offset + rank % times * length
                room.setdefault(sequence + rank // times, []).append((place, length))
        assert sum(len(v) for v in room.values()) == counts.sum()
        for parts in room.values():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [p for p, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
        assert len(room) <= best_fit_decreasing(counts)


def test_documents_fill_sequences_without_gaps(spark):
    texts = odd_texts() + [" ".join(words(i, 5 + i * 7 % 300)) for i in range(150)] + ["same text"] * 60
    docs = documents(spark, texts).repartition(5)
    bpe = byte_pairs.StreamingBpe(byte_pairs.tokenizer_source(spark).value)
    rows = packing.pack(docs).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE
    for i, text in enumerate(texts):
        ids = np.concatenate([*bpe.encode(text or ""), [2]]).astype("<u4")
        parts = sorted(by_document[i], key=lambda r: r.piece)[:: 2 if i < 3 else 1]  # the first rows are repeated
        assert sum(r.length for r in parts) == len(ids)
        for r in parts:
            assert r.ids == ids[r.start : r.start + r.length].tolist()
            assert r.length == packing.SEQUENCE or r.piece == 0
    assert packing.pack(no_documents(spark)).collect() == []


def test_checksums_are_those_of_the_packed_ids(spark, scratch):
    documents(spark, odd_texts()).write.parquet(f"{scratch}/documents.parquet")
    rows = packing.run_pack_documents(spark, scratch).collect()
    packed = packing.pack(spark.read.parquet(f"{scratch}/documents.parquet")).collect()
    expected = sorted((str(r.doc_id), r.piece, r.length, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in packed)
    assert sorted((str(r.doc_id), r.piece, r.length, r.ids_crc32) for r in rows) == expected
