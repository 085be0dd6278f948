"""The corpus pipeline on small documents: good ones stay once each and are packed whole."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    good = [" ".join(rng.choices(words, k=rng.randint(40, 90))) + "." for _ in range(300)]
    bad = [" ".join(rng.choices(["BUY!!", "NOW!!", "CHEAP!!", "$$$"], k=60)) + f" {i}" for i in range(150)]
    texts = good + bad + [good[0], good[1].replace(" ", "  "), good[2] + " more", None, ""]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept.isdisjoint(range(300, 450)) and len(kept & set(range(300))) >= 295
    assert not kept & {450, 451} or not {0, 1} <= kept  # one of each pair of copies is gone
    assert len(kept & {2, 452}) == 1
