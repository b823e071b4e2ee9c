"""A hidden Markov language model over words, trained on a whole corpus.

The latent states are trained by Baum-Welch over whole texts. Meanwhile words come in
classes: a frequent word has one of its own, rarer ones share one by their ending, so that
the states' tables stay small. The last round unties the words. The tokens that each word
is expected to have in each state are summed over the corpus, and every word gets chances
of its own, with its class as the starting point. These lie in a distributed table that
grows with the vocabulary.

The texts are turned into numbers once, in chunks with a dictionary each. Only the
chunks' dictionaries meet in a shuffle, not every word of every text. They are dealt out by
the words' checksums, in pieces that travel compressed, so that all that is known of a word
is summed in one place. The end of a text is a word too, the empty one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carespark.llm.tables import stored, table

STATES = 8
ROUNDS = 6
# Words that make up at least one in so many training tokens have a class of their own;
# the others share one of ENDINGS classes by their last two bytes.
FREQUENT = 20_000
ENDINGS = 1 << 12
# Weight, in tokens, of the words' overall shares in each state's distribution.
PRIOR = 200.0
# Weight, in tokens, of its class in each word's own chances.
CLASS_WEIGHT = 5.0
CHUNK_TOKENS = 1 << 21
# About so many entries of the chunks' dictionaries are summed up together.
PART_WORDS = 1 << 19
# Texts are read in stretches of so many tokens side by side; what is known at their ends is passed on.
STRETCH = 1 << 14
# Chances are scaled at every so many tokens, long before they get too small for a number.
SCALED = 4


def held_out(doc_id: Column) -> Column:
    """Documents the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: the lowest bytes of all first, then the next ones; the high ones are mostly 0."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_words(words: pa.Array) -> bytes:
    """At least one word; none has a line feed."""
    return pa.compress(b"\n".join(words.to_numpy(zero_copy_only=False)), "zstd", asbytes=True)


def unpacked_words(data: bytes) -> pa.Array:
    joined = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
    return pc.split_pattern(pa.array([joined], pa.binary()), b"\n").values


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, schema)], schema=schema)


def _tokens(texts: pa.Array) -> pa.Array:
    """Each text's words and its end."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))


CHUNK = pa.schema(
    {
        "chunk": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "held_out": pa.list_(pa.bool_()),
        "sizes": pa.list_(pa.int64()),
        "ids": pa.binary(),
        "words": pa.binary(),
        "counts": pa.binary(),
        "n_words": pa.int64(),
        "learnt": pa.int64(),
    }
)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as positions in their chunk's dictionary, which has each word's count in training texts."""

    def chunk(number, rows, tokens):
        doc_ids, held, sizes = map(np.concatenate, zip(*rows))
        coded = pa.concat_arrays(tokens).dictionary_encode()
        ids, words = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())
        counts = np.bincount(ids[np.repeat(~held, sizes)], minlength=len(words))
        found = packed(ids), packed_words(words), packed(counts), len(words), counts.sum()
        return _batch([(number, doc_ids, held, sizes, *found)], CHUNK)

    def convert(batches):
        number, total, rows, tokens = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for start in range(0, len(batch), 16):
                doc_ids, held, texts = batch.slice(start, 16).columns
                found = _tokens(texts)
                sizes = found.value_lengths().to_numpy().astype(np.int64)
                rows.append((np.array(doc_ids.to_pylist(), object), held.to_numpy(zero_copy_only=False), sizes))
                tokens.append(found.flatten())
                total += sizes.sum()
                if total >= CHUNK_TOKENS:
                    yield chunk(number, rows, tokens)
                    number, total, rows, tokens = number + 1, 0, [], []
        if rows:
            yield chunk(number, rows, tokens)

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held"), "text").mapInArrow(convert, from_arrow_schema(CHUNK))


def _pieces(words: pa.Array, parts: int):
    """For each part of the vocabulary, the places of its words in ``words``."""
    part = np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)) % parts
    order = np.argsort(part, kind="stable")
    numbers, begins = np.unique(part[order], return_index=True)
    return zip(numbers.tolist(), np.split(order, begins[1:]))


def _merged(pieces: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words of all pieces, and where each piece's words are among them."""
    lists = [unpacked_words(p.as_buffer()) for p in pieces]
    coded = pa.concat_arrays(lists).dictionary_encode()
    return coded.dictionary, np.split(coded.indices.to_numpy(), np.cumsum([len(words) for words in lists])[:-1])


def _summed(places: list[np.ndarray], values: list[np.ndarray], size: int) -> np.ndarray:
    return np.bincount(np.concatenate(places), np.concatenate(values), size).astype(np.int64)


def endings(words: pa.Array) -> np.ndarray:
    coded = pc.binary_slice(words, -2).dictionary_encode()
    return np.array([zlib.crc32(e.as_py()) % ENDINGS for e in coded.dictionary], np.int64)[coded.indices.to_numpy()]


@dataclass
class Classes:
    """The words' classes: endings first, then frequent words. ``masses`` are their smoothed counts."""

    frequent: pa.Array
    masses: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        own = pc.index_in(words, value_set=self.frequent).fill_null(-1).to_numpy(zero_copy_only=False)
        return np.where(own < 0, endings(words), ENDINGS + own.astype(np.int64))


def classes(chunks: DataFrame, parts: int, tokens: int) -> tuple[Classes, int]:
    """From the counts in training texts, which make up ``tokens``; also the number of distinct words."""
    cut = pa.schema({"part": pa.int64(), "words": pa.binary(), "counts": pa.binary()})
    found = pa.schema({"word": pa.binary(), "ending": pa.int64(), "total": pa.int64(), "types": pa.int64()})

    def deal(batches):
        for batch in batches:
            for words, counts in zip(*batch.columns):
                counts = unpacked(counts.as_buffer())
                words, counts = unpacked_words(words.as_buffer()).filter(pa.array(counts > 0)), counts[counts > 0]
                pieces = ((part, words.take(pa.array(at)), counts[at]) for part, at in _pieces(words, parts))
                yield _batch([(part, packed_words(own), packed(n)) for part, own, n in pieces], cut)

    def add(part: pa.Table) -> pa.Table:
        words, places = _merged(part["words"])
        totals = _summed(places, [unpacked(c.as_buffer()) for c in part["counts"]], len(words))
        often = totals * FREQUENT >= tokens
        rows = [(w, None, n, 1) for w, n in zip(words.filter(pa.array(often)).to_pylist(), totals[often])]
        shared, totals = endings(words)[~often], totals[~often]
        types, sums = np.bincount(shared, minlength=ENDINGS), np.bincount(shared, totals, ENDINGS)
        rows += [(None, e, int(sums[e]), types[e]) for e in np.flatnonzero(types)]
        return pa.Table.from_batches([_batch(rows, found)])

    dealt = chunks.select("words", "counts").mapInArrow(deal, from_arrow_schema(cut))
    sums = dealt.groupBy("part").applyInArrow(add, from_arrow_schema(found))
    rows = sums.groupBy("word", "ending").agg(F.sum("total").alias("total"), F.sum("types").alias("types")).collect()
    frequent = sorted((bytes(r["word"]), r["total"] + 1) for r in rows if r["word"] is not None)  # at most FREQUENT
    masses = np.zeros(ENDINGS + len(frequent))
    masses[ENDINGS:] = [mass for _, mass in frequent]
    for r in rows:
        if r["word"] is None:
            masses[r["ending"]] = r["total"] + r["types"]
    return Classes(pa.array([word for word, _ in frequent], pa.binary()), masses), sum(r["types"] for r in rows)


def _steps(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from the longest on, and how many of them have a first, second... token."""
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")


class Model:
    """Chances of the states at the start and after each other, and of the classes in each state."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray, masses: np.ndarray):
        """From expected counts."""
        self.start = (start + 1) / (start + 1).sum()
        self.moves = (moves + 1) / (moves + 1).sum(1, keepdims=True)
        table = emissions + PRIOR * (masses / masses.sum())[:, None]
        self.emissions = table / table.sum(0)

    def untied(self, numbers: np.ndarray, totals: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Words' totals, smoothed and split over the states as ``expected``, with their classes as the starting point."""
        tied = self.emissions[numbers]
        own = expected + CLASS_WEIGHT * tied / tied.sum(1, keepdims=True)
        return own / own.sum(1, keepdims=True) * (totals + 1)[:, None]

    @classmethod
    def initial(cls, masses: np.ndarray) -> Model:
        rng = np.random.default_rng(7)
        leaning = rng.exponential(size=(len(masses), STATES)) + 0.2
        stay = np.full((STATES, STATES), 1.0) + np.eye(STATES) * 50 * STATES
        return cls(np.ones(STATES), stay, leaning * masses[:, None], masses)

    def _through(self, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
        """For each stretch, how its tokens lead from each state at its first to each state after its last.

        Only the proportions within a stretch matter.
        """
        order, active = _steps(sizes)
        begins = begins[order]
        ways = np.tile(np.eye(STATES, dtype=np.float32), (len(sizes), 1, 1))
        met, moves = np.empty_like(ways), self.moves.astype(np.float32)
        for t, n in enumerate(active):
            np.multiply(ways[:n], table[ids[begins[:n] + t]][:, None], out=met[:n])
            np.matmul(met[:n].reshape(-1, STATES), moves, out=ways[:n].reshape(-1, STATES))
            if t % 8 == 7:
                ways[:n] /= ways[:n].sum((1, 2), keepdims=True)
        out = np.empty_like(ways)
        out[order] = ways
        return out

    def _messages(self, ids, begins, sizes, number, table) -> tuple[np.ndarray, np.ndarray]:
        """What a text's earlier stretches say of each one's first state, and the later ones of the state after it."""
        before = np.tile(self.start.astype(np.float32), (len(sizes), 1))
        after = np.ones((len(sizes), STATES), np.float32)
        several = np.flatnonzero((number > 0) | (np.append(number[1:], 0) > 0))
        if len(several):
            some = np.array_split(several, -(-len(several) // 1024))  # so many matrices stay in a core's cache
            ways = np.concatenate([self._through(ids, begins[k], sizes[k], table) for k in some])
            order = np.argsort(number[several], kind="stable")
            turns = np.split(order, np.flatnonzero(np.diff(number[several][order])) + 1)[1:]
            for turn in turns:
                found = np.einsum("nk,nkl->nl", before[several[turn - 1]], ways[turn - 1])
                before[several[turn]] = found / found.sum(1, keepdims=True)
            for turn in reversed(turns):
                found = np.einsum("nkl,nl->nk", ways[turn], after[several[turn]])
                after[several[turn - 1]] = found / found.sum(1, keepdims=True)
        return before, after

    def expect(self, ids: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over whole texts.

        ``ids`` are the rows of ``table`` (a word's chance in each state) of all texts, one
        after another, and ``sizes`` the texts' lengths.
        """
        if not len(ids):
            return np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(table), STATES))
        even = np.maximum(table.mean(1, keepdims=True), np.finfo(float).tiny)  # only a word's proportions matter
        table = (table / even).astype(np.float32)
        moves, back = self.moves.astype(np.float32), self.moves.T.astype(np.float32, order="C")
        pieces = -(-sizes // STRETCH)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        goes_on = np.append(number[1:], 0) > 0
        sizes = np.minimum(STRETCH, np.repeat(sizes, pieces) - number * STRETCH)
        begins = np.cumsum(sizes) - sizes
        state, after = self._messages(ids, begins, sizes, number, table)
        order, active = _steps(sizes)
        state, after, begins, goes_on = state[order], after[order], begins[order], goes_on[order, None]
        ends = np.cumsum(active)
        spans = [slice(end - n, end) for n, end in zip(active, ends)]
        series = ids[np.concatenate([begins[:n] + t for t, n in enumerate(active)])].astype(np.intp)
        chances, one = np.take(table, series, 0, mode="clip"), np.ones((STATES, 1), np.float32)
        forward, scales = np.empty((len(ids), STATES), np.float32), {}
        for t, here in enumerate(spans):
            now = forward[here]
            if t:
                np.matmul(state[: len(now)], moves, out=now)
            else:
                now[:] = state
            now *= chances[here]
            if t % SCALED == 0:
                scales[t] = 1 / (now @ one)
                now *= scales[t]
            state = now
        met, ahead = np.zeros((STATES, STATES)), np.empty((0, STATES), np.float32)
        for t, here in reversed([*enumerate(spans)]):
            now, go = forward[here], len(ahead)
            met += now[:go].T @ ahead
            later = np.empty_like(now)
            np.matmul(ahead, back, out=later[:go])
            if go < len(now):  # stretches that end here
                onward = after[go : len(now)]
                later[go:] = onward @ back
                chance = (now[go:] * later[go:]).sum(1, keepdims=True)
                later[go:] /= chance
                met += now[go:].T @ (onward / chance * goes_on[go : len(now)])
            ahead = chances[here]
            ahead *= later
            if t in scales:
                ahead *= scales[t]
            now *= later
        emissions = np.stack([np.bincount(series, w, len(table)) for w in forward.T], 1)
        return forward[spans[0]][number[order] == 0].sum(0, dtype=np.float64), met * self.moves, emissions

    def log10(self, ids: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each whole text, by the scaled forward recursion."""
        order, active = _steps(sizes)
        begins = (np.cumsum(sizes) - sizes)[order]
        sums, state, one = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1)), np.ones(STATES)
        for t, n in enumerate(active):
            state = state[:n] @ self.moves if t else state
            state *= np.take(table, ids[begins[:n] + t], 0, mode="clip")
            if t % SCALED == 0:
                scale = state @ one
                state /= scale[:, None]
                sums[:n] += np.log10(scale)
            go = active[t + 1] if t + 1 < len(active) else 0
            sums[go:n] += np.log10(state[go:] @ one)  # texts that end here
        out = np.empty(len(sizes))
        out[order] = sums
        return out


@dataclass
class Chunk:
    """What training reads of a chunk: its training texts, its words and their counts."""

    ids: np.ndarray
    sizes: np.ndarray
    words: pa.Array
    counts: bytes


LEARNT = ["held_out", "sizes", "ids", "words", "counts", "chunk"]


def _read(batches):
    """Each chunk and its number."""
    for batch in batches:
        for held, sizes, ids, words, counts, number in zip(*(batch.column(c) for c in LEARNT)):
            learnt, sizes = ~held.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy()
            ids = unpacked(ids.as_buffer(), np.int32)[np.repeat(learnt, sizes)]
            yield Chunk(ids, sizes[learnt], unpacked_words(words.as_buffer()), counts.as_py()), number.as_py()


def train(chunks: DataFrame, known: Classes) -> Model:
    """Baum-Welch over every training text, ROUNDS times."""
    spark, model, size = chunks.sparkSession, Model.initial(known.masses), len(known.masses)
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model, known))

        def count(batches, shared=shared):
            model, known = shared.value
            sums = np.zeros((size + STATES + 1, STATES))
            for chunk, _ in _read(batches):
                start, moves, emissions = model.expect(known.of(chunk.words)[chunk.ids], chunk.sizes, model.emissions)
                sums[:size] += emissions
                sums[size:-1] += moves
                sums[-1] += start
            rows = np.flatnonzero(sums.any(1))
            yield pa.RecordBatch.from_arrays([*map(pa.array, sums[rows].T), pa.array(rows, pa.int32())], [*columns, "row"])

        counts = chunks.select(*LEARNT).mapInArrow(count, ", ".join(f"{c} double" for c in columns) + ", row int")
        sums = np.zeros((size + STATES + 1, STATES))
        for row in counts.groupBy("row").agg(*(F.sum(c) for c in columns)).collect():  # a row per class and state
            sums[row[0]] = row[1:]
        model = Model(sums[-1], sums[size:-1], sums[:size], known.masses)
    return model


# For a piece of a chunk's dictionary: the words' places in it and what the whole corpus says of them.
KNOWN = pa.schema(
    {
        "part": pa.int64(),
        "chunk": pa.int64(),
        "places": pa.binary(),
        "totals": pa.binary(),
        "classes": pa.binary(),
        "expected": pa.binary(),
        "states": pa.list_(pa.float64()),
    }
)


def untied(chunks: DataFrame, parts: int, shared: Broadcast) -> DataFrame:
    """For every chunk's words, their totals, classes and how many of them are expected in each state.

    ``states`` has the sums of the words' weights in one piece of each part of the vocabulary.
    """
    blobs = ["places", "words", "counts", "expected"]
    cut = pa.schema({"part": pa.int64(), "chunk": pa.int64()} | dict.fromkeys(blobs, pa.binary()))

    def deal(batches):
        model, known = shared.value
        for chunk, number in _read(batches):
            words, counts = chunk.words, unpacked(chunk.counts)
            _, _, expected = model.expect(chunk.ids, chunk.sizes, model.emissions[known.of(words)])
            expected = np.rint(expected * 1024).astype(np.int64)  # most are 0 then, which takes little room
            rows = []
            for part, at in _pieces(words, parts):
                found = packed_words(words.take(pa.array(at))), packed(counts[at]), packed(expected[at].T.ravel())
                rows.append((part, number, packed(np.diff(at, prepend=0)), *found))
            yield _batch(rows, cut)

    def add(part: pa.Table) -> pa.Table:
        model, known = shared.value
        words, places = _merged(part["words"])
        totals = _summed(places, [unpacked(c.as_buffer()) for c in part["counts"]], len(words))
        pieces = [unpacked(e.as_buffer()).reshape(STATES, -1) for e in part["expected"]]
        expected = np.stack([_summed(places, [p[k] for p in pieces], len(words)) for k in range(STATES)])
        numbers, learnt = known.of(words), totals > 0
        weights = model.untied(numbers[learnt], totals[learnt], expected.T[learnt] / 1024)
        rows, states = [], weights.sum(0)
        for number, chunk, old, at in zip(*(part[c].to_pylist() for c in ("part", "chunk", "places")), places):
            rows.append((number, chunk, old, packed(totals[at]), packed(numbers[at]), packed(expected[:, at].ravel()), states))
            states = None
        return pa.Table.from_batches([_batch(rows, KNOWN)])

    dealt = chunks.select(*LEARNT).mapInArrow(deal, from_arrow_schema(cut))
    return stored(dealt.groupBy("part").applyInArrow(add, from_arrow_schema(KNOWN)), "word-states")


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text by the model and by plain smoothed word counts.

    The model learns from the documents that aren't held out. An unknown word has the same
    probability in every state as by plain counts. A null or empty text is its end alone.
    Repeated rows count as often as they occur; rows without doc_id are learnt from and
    scored; other columns of ``docs`` are ignored.
    """
    spark, chunks = docs.sparkSession, stored(_chunks(docs), "word-chunks")
    tokens, entries = chunks.select(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("learnt", "n_words"))).first()
    if tokens:
        parts = 1 + entries // PART_WORDS
        known, types = classes(chunks, parts, tokens)
        shared = spark.sparkContext.broadcast((train(chunks, known), known))
        words = untied(chunks, parts, shared)
        states = np.array(words.select(*(F.sum(F.col("states")[k]) for k in range(STATES))).first())
    else:
        types, states, words = 0, np.ones(STATES), spark.createDataFrame([], from_arrow_schema(KNOWN))
        shared = spark.sparkContext.broadcast((Model.initial(np.ones(1)), None))
    room = tokens + types + 1

    def rate(texts: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
        row, model = texts.iloc[0], shared.value[0]
        ids, sizes = unpacked(row["ids"], np.int32), np.asarray(row["sizes"], np.int64)
        totals, chances = np.zeros(row["n_words"], np.int64), np.full((row["n_words"], STATES), 1 / room)
        for piece in pieces.itertuples():
            at, total = np.cumsum(unpacked(piece.places)), unpacked(piece.totals)
            totals[at], learnt = total, total > 0
            expected = unpacked(piece.expected).reshape(STATES, -1).T[learnt] / 1024
            weights = model.untied(unpacked(piece.classes)[learnt], total[learnt], expected)
            chances[at[learnt]] = weights / states * (1 - 1 / room)
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["doc_ids"]], "Int64"),
                "held_out": np.asarray(row["held_out"], bool),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((totals > 0)[ids].astype(np.int64), starts),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(np.log10(totals + 1.0)[ids], starts) - sizes * np.log10(float(room)),
                "score": model.log10(ids, sizes, chances),
            }
        )

    texts = chunks.select("chunk", "doc_ids", "held_out", "sizes", "ids", "n_words")
    return texts.groupBy("chunk").cogroup(words.drop("part", "states").groupBy("chunk")).applyInPandas(
        rate,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def run_hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``."""
    return score(table(spark, data_dir, "documents"))
