"""The pipeline's stages hand on whole documents and end in packed sequences."""

import corpus_pipeline
from tabforge.llm.tables import stored


def test_stages_keep_columns_and_drop_only_what_they_should(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert after and after.keys() <= before.keys()
        if name == "secret_scan":
            assert after.keys() == before.keys() and all("[SECRET]" in t for i, t in after.items() if t != before[i])
        if name == "exact_dedup":
            assert len(set(after.values())) == len(after) == len(set(before.values()))
        before = after
    packed = corpus_pipeline.packing(spark, docs, sf_small).toPandas()
    assert set(packed.doc_id) == set(before)
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()


def test_stages_leave_columns_with_their_own_names_alone(spark, sf_small):
    # Made-up columns with names that the operators use themselves; the credential is invented.
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr(
        "*", "'mine' as kept", "7 as n_words", "doc_id as secrets", "1.5D as log_words", "'x' as keep_id", "text is null as `a.b`")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), name)
        assert docs.where("kept = 'mine' and n_words = 7 and secrets = doc_id and log_words = 1.5 and keep_id = 'x'").count() == docs.count() > 0
