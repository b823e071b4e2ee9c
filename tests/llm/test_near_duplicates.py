import random

import pytest

from carespark.llm import components, near_duplicates, tables
from tests.llm.cases import documents, no_documents, odd_texts, words


def plain_components(ids, texts):
    """Least linked id of each document, comparing every pair of sets."""
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        size = min(5, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    root = dict(zip(ids, ids))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, a in zip(ids, sets):
        for y, b in zip(ids, sets):
            if x < y and a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(x), find(y)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in zip(ids, sets)}


@pytest.mark.parametrize("block, scouts", [(7, 0), (7, 2), (1024, 16)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block, scouts):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(near_duplicates, "SCOUTS", scouts)
    rng = random.Random(8)
    texts = odd_texts()
    for family in range(6):
        base = words(family, 120)
        for _ in range(30):
            base = base if family % 2 else list(base)  # odd families: each a copy of one text; even: chains
            copy = base if not family % 2 else list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    expected = plain_components(range(len(texts)), texts)
    assert len(rows) == len(texts) + 4
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
            assert r.kept == (r.doc_id == r.component_id)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, ["own words only here you see", text, text.upper(), text + " more", None])
    kept = near_duplicates.keep_first(docs)
    # The first rows occur twice in ``docs``.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "1", "4", "None"] and kept.columns == docs.columns
    nameless = kept.selectExpr("CAST(NULL AS LONG) doc_id", *docs.columns[1:])
    assert near_duplicates.keep_first(nameless.union(nameless)).count() == 5  # the null text is like no other
    assert near_duplicates.near_duplicates(no_documents(spark)).collect() == []


def test_long_chains_are_one_component(spark):
    ids = list(range(300))
    random.Random(2).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (1001, 1000), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in components.connected(edges).collect()}
    assert roots == {i: 0 for i in ids} | {1000: 1000, 1001: 1000}


def test_the_smallest_id_of_a_group_stays_wherever_its_row_is(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [text, text + " more", "own words only here you see"]).where("doc_id IS NOT NULL")
    kept = near_duplicates.keep_first(docs.orderBy("doc_id", ascending=False).coalesce(1))
    assert {0, 2} == {r.doc_id for r in kept.collect()} & {0, 1, 2}


def test_components_are_found_without_broadcasts(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.stored(df, name)

    monkeypatch.setattr(components, "stored", stored)
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {tuple(r) for r in components.connected(chain).collect()} == {(i, 0) for i in range(21)}
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    # Made-up texts, each of them 200 times.
    texts = [" ".join(words(i % 20, 30)) for i in range(4000)]
    kept = near_duplicates.keep_first(documents(spark, texts))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # less than a number for each row takes
    try:
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == list(range(20))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
