"""The whole chain on a small made-up corpus."""

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, odd_documents, tokenizers, tmp_path):
    docs = odd_documents.selectExpr("doc_id", "text", "'en' lang", "'made-up' source", "length(text) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert [t for t in texts.values() if t and t.lower() == "one"] == ["one"]
    assert sum("w99" in (t or "") for t in texts.values()) == 1
    assert sum((t or "").count("shared5 ") for t in texts.values()) == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == texts.keys()
