"""Every stage of the pipeline acts on documents made up for the test."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")


def test_stages_take_effect(spark, tmp_path):
    text = lambda tag, n=40: " ".join(f"{tag}{i}" for i in range(n))
    docs = [(1, text("a")), (2, text("a") + " more"), (3, "again and " * 30), (4, text("b") + " " + text("item", 20)),
            (5, text("c") + " password=madeupvalue1"), (6, None), (7, text("d"))]
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text("item", 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 5, 7]
    hidden = corpus_pipeline.hide_secrets(spark, frame, "").where("doc_id = 5").first()
    assert "madeup" not in hidden.text and hidden.n_chars == len(hidden.text)
