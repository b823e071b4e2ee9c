import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from carespark.llm import byte_pairs
from tests.llm.cases import documents, no_documents, odd_texts

FILE = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def both():
    return byte_pairs.StreamingBpe(FILE.read_text()), Tokenizer.from_file(str(FILE))


def test_stretches_do_not_change_the_tokens(both):
    bpe, library = both
    rng = random.Random(3)
    parts = ["a", "the ", "ing", "'", "s", "'ll", "  ", "\n", "9", "é", "漢", "🙂", "--", "=", "<|endoftext|>", "\x85", "<|endo"]
    for some in [parts, parts[:3], ["-", "'", "s"], [" ", "\n", "a"], ["a"]] * 40:
        text = "".join(rng.choice(some) for _ in range(rng.randrange(900)))
        expected = library.encode(text, add_special_tokens=False).ids
        for stretch in (50, 400):
            assert [int(i) for ids in bpe.encode(text, stretch) for i in ids] == expected
        assert "".join(bpe.decode(bpe.encode(text, 60))) == text


def test_memory_stays_bounded_within_one_word(both):
    bpe, _ = both
    held = max(len(ids) for ids in bpe.encode("x" * 400_000, 1000))
    assert held <= 1000 + bpe.lookahead


def test_lookahead_follows_chains_of_merges():
    assert byte_pairs.sufficient_lookahead([]) == 0
    assert byte_pairs.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert byte_pairs.sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


def test_round_trip_equals_the_library(spark, both):
    texts = odd_texts()
    rows = byte_pairs.round_trip(documents(spark, texts), str(FILE)).collect()
    assert len(rows) == len(texts) + 4
    for r in rows:
        text = ("a text without an id" if r.doc_id is None else texts[r.doc_id]) or ""
        ids = both[1].encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.round_trip(no_documents(spark), str(FILE)).collect() == []


def test_encoded_documents_hold_their_ids(spark, both):
    texts = odd_texts()
    rows = byte_pairs.encoded(documents(spark, texts).select("doc_id", "text"), str(FILE)).collect()
    assert len(rows) == len(texts) + 4
    for r in rows:
        text = ("a text without an id" if r.doc_id is None else texts[r.doc_id]) or ""
        assert r.ids == both[1].encode(text, add_special_tokens=False).ids
