import numpy as np

import corpus_pipeline
from carespark.llm import byte_pairs
from tests.llm.cases import documents, no_documents, odd_texts, words


def test_stages_take_effect_and_keep_columns(spark, scratch):
    # Made-up texts: good ones, littered ones, repetitions, near copies and an invented address.
    good = [" ".join(words(i, 90)) for i in range(200)]
    good[7] += " write to jane.doe@mail.example.com"
    bad = [" ".join(w + "$$$" for w in words(i, 90)) for i in range(300, 400)]
    texts = good + bad + ["again and again " * 50, good[0] + " more", *odd_texts()]
    docs = documents(spark, texts)
    docs.write.parquet(scratch + "/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents(spark, []).columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(200)) <= set(kept) and not set(range(200, 302)) & set(kept)
    assert "jane.doe" not in kept[7] and kept[8] == good[8]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(kept)
    bpe = byte_pairs.StreamingBpe(byte_pairs.tokenizer_source(spark).value)
    ids = {r.doc_id: np.array(r.ids) for r in packed.where("piece = 0").collect()}
    assert all("".join(bpe.decode([ids[i][:-1]])) == kept[i] for i in range(200))
    no_documents(spark).write.parquet(scratch + "/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/none/labels.parquet")
    assert corpus_pipeline.run(spark, scratch + "/none").collect() == []
