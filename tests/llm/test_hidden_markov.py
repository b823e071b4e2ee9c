import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carespark.llm import hidden_markov
from tests.llm.cases import documents, no_documents, odd_texts, words


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.Model.initial(np.arange(1.0, 51))
    text = np.array([5, 20, 7, 49], np.int32)
    total = 0.0
    for path in itertools.product(range(hidden_markov.STATES), repeat=len(text)):
        p = model.start[path[0]]
        for t, k in enumerate(path):
            p *= model.emissions[text[t], k] * (model.moves[path[t - 1], k] if t else 1)
        total += p
    found = model.log10(np.concatenate([text[:1], text, text[:2]]), np.array([1, 4, 2]), model.emissions)
    assert found[1] == pytest.approx(math.log10(total))
    assert model.emissions.sum(0) == pytest.approx(np.ones(hidden_markov.STATES))


@pytest.mark.parametrize("stretch", [1, 2, 1024])
def test_expected_counts_are_those_of_all_paths(monkeypatch, stretch):
    monkeypatch.setattr(hidden_markov, "STRETCH", stretch)
    model, states = hidden_markov.Model.initial(np.arange(1.0, 7)), hidden_markov.STATES
    texts = [[1, 2, 3], [4], [4, 0, 5, 5]]
    start, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((6, states))
    for text in texts:
        paths = np.array(list(itertools.product(range(states), repeat=len(text))))
        chance = model.start[paths[:, 0]] * model.emissions[text, paths].prod(1) * model.moves[paths[:, :-1], paths[:, 1:]].prod(1)
        chance /= chance.sum()
        np.add.at(start, paths[:, 0], chance)
        for t, symbol in enumerate(text):
            np.add.at(emissions[symbol], paths[:, t], chance)
            if t:
                np.add.at(moves, (paths[:, t - 1], paths[:, t]), chance)
    found = model.expect(np.concatenate(texts), np.array([len(t) for t in texts]), model.emissions)
    for one, other in zip(found, (start, moves, emissions)):
        assert one == pytest.approx(other, rel=1e-4, abs=1e-6)


def test_scores_beat_plain_counts_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "CHUNK_TOKENS", 5000)
    # Made-up texts in four "languages" that share no words.
    rng = np.random.default_rng(0)
    lists = [[w + "aeiou"[k] for w in words(k, 300)] for k in range(4)]
    texts = odd_texts() + [" ".join(rng.choice(lists[i % 4], 60)) for i in range(400)]
    rows = hidden_markov.score(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 4
    learnt, every = Counter(), []
    for r in rows:
        text = "a text without an id" if r.doc_id is None else texts[r.doc_id]
        tokens = [*(text or "").encode().lower().split(), None]
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        every.append((r, tokens))
        if not r.held_out:
            learnt.update(tokens)
    size = sum(learnt.values())
    for r, tokens in every:
        assert (r.n_tokens, r.train_tokens) == (len(tokens), size)
        assert r.n_known == sum(learnt[t] > 0 for t in tokens)
        plain = sum(math.log10((learnt[t] + 1) / (size + len(learnt) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(plain)
    held = [r for r, _ in every if r.held_out and r.doc_id >= 16]
    assert sum(r.score - r.base_score for r in held) > 0.3 * sum(r.n_tokens for r in held)


def test_numbers_and_words_travel_small_and_come_back():
    numbers = np.random.default_rng(1).integers(0, 50, 10_000).astype(np.int32)
    assert len(hidden_markov.packed(numbers)) < numbers.nbytes / 3
    assert (hidden_markov.unpacked(hidden_markov.packed(numbers), np.int32) == numbers).all()
    for some in ([b""], [b"a", b"", "\u00e9\x1c".encode()], [w.encode() for w in words(3, 5000)]):
        assert hidden_markov.unpacked_words(hidden_markov.packed_words(pa.array(some))).to_pylist() == some


def test_parts_of_the_vocabulary_make_no_difference(spark, monkeypatch):
    # Made-up texts; some of their words come in one text only.
    docs = documents(spark, odd_texts() + [" ".join([*words(i % 5, 80), f"only{i}"]) for i in range(150)])
    whole = {r.doc_id: r for r in hidden_markov.score(docs).collect() if r.doc_id is not None}
    monkeypatch.setattr(hidden_markov, "CHUNK_TOKENS", 2000)
    monkeypatch.setattr(hidden_markov, "PART_WORDS", 200)
    for r in hidden_markov.score(docs).collect():
        if r.doc_id is not None:
            assert r[:5] == whole[r.doc_id][:5]
            assert r[5:] == pytest.approx(whole[r.doc_id][5:], rel=1e-3)


def test_no_documents(spark):
    assert hidden_markov.score(no_documents(spark)).collect() == []
