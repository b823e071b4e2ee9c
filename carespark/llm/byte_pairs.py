"""Byte-pair encoding of texts of any length in constant memory, and its decoding.

A merge can only reach back so far: how the text goes on may change the tokens of the
last ``lookahead`` bytes, and no earlier ones. The encoder therefore reads a text in
stretches, emits the tokens that end before the lookahead and goes on from there.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from carespark.llm.tables import computed, table

STRETCH = 1 << 16  # characters read at a time
# How byte-level BPE files cut a text into pieces that no merge crosses.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places where reading can start anew: a fresh start cuts the rest into the same pieces,
# or goes on inside one piece.
RESTART = regex.compile(
    r"""(?<=\S)(?=\s)|(?<=\p{L})(?=\p{L})|(?<=\p{N})(?=\p{N})|(?<=\s)(?=\s\s)
    |(?<=[^\s\p{L}\p{N}])(?=[^\s\p{L}\p{N}])(?!'\p{L})""",
    regex.VERBOSE,
)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """The most bytes before the end of the known text whose tokens may still change.

    Where two texts part, a merge (u, v) carries the difference on to the left by u if
    its v begins where the difference begins. The next merge of such a chain comes later
    in the list, and its v begins with the former u. The longest chain is the bound.
    """
    first: dict[str, str] = {}  # merged token -> its left part
    reach: dict[str, int] = {}  # left part -> longest chain that ends with it
    for left, right in merges:
        before, start = 0, right
        while start:
            before = max(before, reach.get(start, 0))
            start = first.get(start, "")
        reach[left] = max(reach.get(left, 0), before + len(left))
        first.setdefault(left + right, left)
    return max(reach.values(), default=0)


class StreamingBpe:
    """Encoder and decoder for the byte-level BPE file with the content ``source``."""

    def __init__(self, source: str):
        parts = json.loads(source)
        letters = byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.lookahead = sufficient_lookahead(merges) + max([4, *(len(t.encode()) for t in special)])
        self.encoding = tiktoken.Encoding("bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.int64)

    def encode(self, text: str, stretch: int = STRETCH) -> Iterator[np.ndarray]:
        """The token ids of ``text``, a stretch at a time."""
        start, rest, size = 0, "", stretch
        while start < len(text):
            rest += text[start : start + size]
            start += size
            ids = self.encoding.encode_to_numpy(rest, allowed_special=self.special)
            if start < len(text):
                count, rest = self._stable(ids, rest)
                ids = ids[:count]
            yield ids

    def _stable(self, ids: np.ndarray, text: str) -> tuple[int, str]:
        """How many tokens are final, and the text after them."""
        data = text.encode()
        ends = np.cumsum(self.lengths[ids])
        count = int(np.searchsorted(ends, len(data) - self.lookahead, "right"))
        while count:
            end = int(ends[count - 1])
            if data[end] & 0xC0 != 0x80:  # between characters
                rest = data[end:].decode()
                if RESTART.match(text, len(text) - len(rest)):
                    return count, rest
            count -= 1
        return 0, text

    def decode(self, stretches: Iterator[np.ndarray]) -> Iterator[str]:
        """The text of the tokens, as far as its characters are complete."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in stretches:
            yield characters.decode(b"".join(map(self.tokens.__getitem__, ids.tolist())))
        yield characters.decode(b"", True)


_loaded: dict[str, StreamingBpe] = {}


def loaded(source: str) -> StreamingBpe:
    """One encoder per worker process and file."""
    if source not in _loaded:
        _loaded.clear()
        _loaded[source] = StreamingBpe(source)
    return _loaded[source]


def tokenizer_source(spark: SparkSession, path: str | None = None):
    """The tokenizer file's text (a few MB), broadcast; the default file is in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the token ``ids`` of each text in place of ``text``; a null text has none."""
    source = tokenizer_source(docs.sparkSession, tokenizer)

    def encoder():
        bpe = loaded(source.value)
        return lambda text: (np.concatenate([np.empty(0, "i4"), *bpe.encode(text or "")]).astype("i4"),)

    return computed(docs, "text", encoder, "ids array<int>")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and the hashes of the ids and of the text decoded from them.

    A null text counts as empty: no tokens, and the hashes of nothing. Repeated rows
    each give a row; other columns of ``docs`` are ignored.
    """
    source = tokenizer_source(docs.sparkSession, tokenizer)

    def digest(bpe: StreamingBpe, text: str | None) -> tuple[int, str, str]:
        ids_hash, text_hash, count = hashlib.sha256(), hashlib.sha256(), 0

        def seen() -> Iterator[np.ndarray]:
            nonlocal count
            for ids in bpe.encode(text or ""):
                count += len(ids)
                ids_hash.update(ids.astype("<u4").tobytes())
                yield ids

        for part in bpe.decode(seen()):
            text_hash.update(part.encode())
        return count, ids_hash.hexdigest(), text_hash.hexdigest()

    def converter():
        bpe = loaded(source.value)
        return lambda text: digest(bpe, text)

    return computed(
        docs.select("doc_id", "text"), "text", converter, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def run_byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip(table(spark, data_dir, "documents"))
