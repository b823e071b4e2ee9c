"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

A document's signature has COORDINATES values; two documents agree on a coordinate with
the probability of their Jaccard similarity. Pairs that agree on at least MATCHES
coordinates are candidates, confirmed on their full sets of shingles.

Such pairs share one of the first ``COORDINATES - MATCHES + 1`` values of each when the
values are put in order from rare to common, so only these are posted. Values that many
unrelated texts share (a licence line, a passage) thus hardly ever make a posting list,
and values that no other document has make none. Lists with the same members are read
once. Equal sets of shingles are one class from the start, so copies make no pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.llm.components import connected
from carespark.llm.tables import computed, stored, table
from carespark.llm.words import WordHashes, windows
from carespark.operators.joins import size_checked

SHINGLE = 5
SIMILAR_PERCENT = 75
COORDINATES = 48
# At a similarity of 0.75, fewer matches than this have a probability of 2 in 10 million.
MATCHES = 20
# Lists are compared in blocks of at most about so many documents and shingles.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 20
# About so many members of a long list meet all others in the first pass.
SCOUTS = 16

_odd = np.random.default_rng(1).integers(0, 1 << 63, (2, COORDINATES), np.uint64)
FACTORS, OFFSETS = _odd[0] | np.uint64(1), _odd[1]


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of SHINGLE words, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    return np.unique(windows(hashes.of(words), min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The least of each coordinate's hashes over the set, 32 bits each."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_set), 4096):
        part = shingle_set[start : start + 4096, None] * FACTORS + OFFSETS
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def class_of(shingle_set: np.ndarray) -> bytes:
    """128 bits that tell sets of shingles apart."""
    mixed = (shingle_set ^ (shingle_set >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.array([shingle_set.sum(), (mixed ^ (mixed >> np.uint64(32))).sum()], np.uint64).tobytes()


def described(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the ``class`` of equal shingle sets and the signature."""

    def describer():
        hashes = WordHashes()

        def describe(text: str | None):
            found = shingles(text, hashes)
            return len(found), class_of(found), signature(found).view(np.int32).tolist() if len(found) else None

        return describe

    return computed(
        docs.select("doc_id", "text"), "text", describer, "n_shingles long, class binary, signature array<int>"
    )


def posting_lists(members: DataFrame) -> DataFrame:
    """The members of every posting list of two or more, lists with equal members once."""
    values = members.select("member", F.posexplode("signature").alias("at", "value"))
    common = values.groupBy("at", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = values.join(common.hint("merge"), ["at", "value"])
    # Values of their own come first in a document's order, so they use up places.
    rank = F.expr(f"transform(array_sort(posted), (p, i) -> struct(p, i + {COORDINATES} - size(posted) AS place))")
    posted = (
        shared.groupBy("member")
        .agg(F.collect_list(F.struct("size", "at", "value")).alias("posted"))  # at most COORDINATES
        .select("member", F.explode(rank).alias("r"))
        .where(F.col("r.place") <= COORDINATES - MATCHES)
        .select("member", "r.p.at", "r.p.value")
    )
    posted = stored(posted.join(members.select("member", "n_shingles").hint("merge"), "member"), "postings")
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "member")).alias(f"mark{k}") for k in (0, 1)]
    lists = (
        posted.groupBy("at", "value")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), *marks)
        .where("size > 1")
        .groupBy("size", "shingles", "mark0", "mark1")
        .agg(F.min(F.struct("at", "value")).alias("kept"))
        .select("size", "shingles", "kept.*")
    )
    lists = lists.withColumn("blocks", blocks_for("size", "shingles"))
    return posted.join(lists.hint("merge"), ["at", "value"]).select("member", "at", "value", "size", "blocks")


def blocks_for(size: str, shingles: str) -> Column:
    """Blocks that so many members with so many shingles need."""
    return F.ceil(F.greatest(F.col(size) / BLOCK_MEMBERS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def linked(group: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b), a < b, that connect all similar members of different roots in one block."""
    group = group.sort_values("node")
    nodes, roots = group["node"].to_numpy(), group["root"].to_numpy()
    marks = np.stack(group["signature"].to_list())
    matches = np.zeros((len(nodes), len(nodes)), np.uint8)
    for column in marks.T:
        matches += column[:, None] == column
    near = (matches >= MATCHES) & (roots[:, None] != roots)
    some = near.any(1)
    nodes, near = nodes[some], near[np.ix_(some, some)]
    sets = [np.frombuffer(s, np.uint64) for s, ok in zip(group["shingles"], some) if ok]
    links = []
    if sets:
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, which = owner[times[which] > 1], which[times[which] > 1]  # only shared shingles can meet
        _, which = np.unique(which, return_inverse=True)
        common = np.zeros(near.shape, np.float32)
        for start in range(0, int(which.max(initial=-1)) + 1, 4096):
            inside = (which >= start) & (which < start + 4096)
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[inside], which[inside] - start] = 1
            common += part @ part.T
        near &= 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)
        root = np.arange(len(sets))
        while True:  # the least member reachable; each round looks one link further and follows roots
            least = np.minimum(root, np.where(near, root, len(sets)).min(1))
            least = np.minimum(least, least[least])
            if (least == root).all():
                break
            root = least
        links = [(nodes[r], n) for r, n in zip(root, nodes) if nodes[r] != n]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def full_sets(listed: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """member, node, signature and shingles of every ``member`` of ``listed``."""
    needed = members.join(listed.select("member").distinct().hint("merge"), "member").select(
        "member", "node", "class", F.col("node").alias("doc_id")
    )
    # Few documents have anything near them, so their ids often fit a broadcast, and then
    # the texts stay where they are.
    texts = docs.join(size_checked(stored(needed, "listed-members")), "doc_id").drop("doc_id")

    def describer():
        hashes = WordHashes()

        def describe(text: str | None):
            found = shingles(text, hashes)
            return class_of(found), signature(found).view(np.int32).tolist(), found.tobytes()

        return describe

    sets = computed(texts, "text", describer, "found binary, signature array<int>, shingles binary")
    return sets.where("found = class").drop("found", "class").dropDuplicates(["member"])


def links_within(blocks: DataFrame) -> DataFrame:
    """Links between the similar members of each block of each list, confirmed on full sets."""
    return blocks.groupBy("at", "value", "block").applyInPandas(
        lambda group: linked(group[["node", "root", "signature", "shingles"]]), "a long, b long"
    )


def still_apart(lists: DataFrame, members: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks of the long lists that hold members of more than one component.

    A block is a pair: some of the members outside the list's largest component, and some
    of all its members. Every member outside meets every other member in one of them.
    """
    placed = (
        lists.where("blocks > 1")
        .join(members.select("member", "node", "n_shingles").hint("merge"), "member")
        .join(roots.hint("merge"), "node", "left")
        .select("member", "at", "value", "blocks", "n_shingles", F.coalesce("root", "node").alias("root"))
    )
    placed = stored(placed, "long-lists")
    outside = (
        placed.groupBy("at", "value", "root")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
        .groupBy("at", "value")
        .agg(F.max(F.struct("size", "shingles", "root")).alias("main"), F.sum("size").alias("size"), F.sum("shingles").alias("shingles"))
        .selectExpr("at", "value", "main.root AS main", "size - main.size AS size", "shingles - main.shingles AS shingles")
        .where("size > 0")
        .select("at", "value", "main", blocks_for("size", "shingles").alias("parts"))
    )
    pairs = """array_distinct(concat(
        transform(sequence(0, parts - 1), p -> struct(p AS part, int(pmod(xxhash64(member), blocks)) AS block)),
        transform(IF(root = main, array(), sequence(0, blocks - 1)),
                  b -> struct(int(pmod(xxhash64(member), parts)) AS part, b AS block))))"""
    return placed.join(outside, ["at", "value"]).select("member", "root", "at", "value", F.explode(F.expr(pairs)).alias("block"))


def components_of(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked with, of all members with a similar one."""
    lists = stored(posting_lists(members), "posting-lists")
    first = f"""IF(blocks > 1 AND pmod(xxhash64(member, 1), size) < {SCOUTS},
        sequence(0, blocks - 1), array(int(pmod(xxhash64(member), blocks))))"""
    dealt = lists.select("member", "at", "value", F.explode(F.expr(first)).alias("block"))
    sets = full_sets(lists, members, docs).withColumn("root", F.col("node"))
    roots = connected(links_within(dealt.join(sets, "member")))
    apart = stored(still_apart(lists, members, roots), "still-apart")
    if apart.isEmpty():
        return roots
    more = links_within(apart.join(full_sets(apart, members, docs), "member"))
    return connected(roots.toDF("a", "b").union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of
    SIMILAR_PERCENT or more; ``component_id`` is the smallest doc_id reachable over links,
    and ``kept`` marks that document. Texts under SHINGLE words are one shingle; null and
    empty texts and null doc_ids are linked with nothing. Repeated rows stay repeated and
    get the same values; other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    about = stored(described(docs), "signatures")
    real = about.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = Window.partitionBy("class").orderBy("doc_id")
    classes = stored(
        real.withColumn("row", F.row_number().over(first))
        .where("row = 1")
        .select(
            F.monotonically_increasing_id().alias("member"), "class", F.col("doc_id").alias("node"), "n_shingles", "signature"
        ),
        "classes",
    )
    roots = components_of(classes, docs)
    named = classes.join(roots.hint("merge"), "node", "left").select("class", F.coalesce("root", "node").alias("component_id"))
    found = real.select("doc_id", "n_shingles", "class").join(named.hint("merge"), "class").drop("class")
    alone = about.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document of ``documents``."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each component; their columns are unchanged.

    Rows are told apart by a number of their own, so copies go too where ids are null or repeated.
    """
    row = "row"
    while any(c.lower().startswith(row) for c in docs.columns):
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    found = stored(found.select(F.col("doc_id").alias(row), "component_id"), "row-components")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = (
        found.join(rows.select(row, "doc_id").hint("merge"), row)
        .groupBy("component_id")
        .agg(F.min(order).alias("first"))
        .select(f"first.{row}")
    )
    dropped = found.select(row).join(first.hint("merge"), row, "left_anti")
    # A bit for each row: the table is so small that Spark broadcasts it, and the texts stay where they are.
    block, bits = f"{row}_block", f"{row}_bits"
    marks = dropped.groupBy(F.expr(f"{row} DIV 64").alias(block)).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int({row} % 64))")).alias(bits)
    )
    marked = rows.join(stored(marks, "dropped-rows"), F.expr(f"{row} DIV 64 = {block}"), "left")
    return marked.where(f"{bits} IS NULL OR getbit({bits}, int({row} % 64)) = 0").select(*docs.columns)
