from carespark.llm import compression_quality
from tests.llm.cases import documents, no_documents, odd_texts, words

LABELS = "doc_id long, quality int, toxic int, text string"


def labelled(spark, count):
    """Made-up texts: every fourth is littered with marks and labelled bad."""
    texts = [" ".join(w + "$$$" * (i % 4 == 0) for w in words(i, 120)) for i in range(count)]
    labels = [(i, int(i % 4 > 0), 0, "clash") for i in range(count)]
    return texts, spark.createDataFrame(labels + [(None, 1, 0, ""), (1, None, 0, ""), (2, 1, 0, "")], LABELS)


def test_held_out_documents_are_told_apart(spark):
    texts, labels = labelled(spark, 400)
    rows = compression_quality.scored(documents(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None]
    assert 80 < len(held) < 200
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_odd_texts_and_missing_labels(spark):
    _, labels = labelled(spark, 40)
    docs = documents(spark, odd_texts())
    assert compression_quality.scored(docs, labels).count() == docs.count()
    none = labels.limit(0)
    assert {r.score for r in compression_quality.scored(docs, none).collect()} == {0.5}
    assert compression_quality.scored(no_documents(spark), labels).collect() == []
    kept = compression_quality.keep_good(docs, none)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_rows_that_share_an_id_are_judged_on_their_own(spark):
    texts, labels = labelled(spark, 400)
    docs = documents(spark, texts)
    bad, good = (next(i for i in range(4, 400) if (i % 4 == 0) == is_bad) for is_bad in (True, False))
    doubled = docs.union(docs.where(f"doc_id IN ({bad}, {good})").selectExpr("7000L", "text", *docs.columns[2:]))
    doubled = doubled.union(docs.where(f"doc_id IN ({bad}, {good})").selectExpr("CAST(NULL AS LONG)", "text", *docs.columns[2:]))
    kept = compression_quality.keep_good(doubled, labels)
    assert [r.text for r in kept.where("doc_id = 7000").collect()] == [texts[good]]
    assert texts[good] in [r.text for r in kept.where("doc_id IS NULL").collect()]
