"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

import corpus_pipeline
from meterlake.session import create_small_dataframe, stored
from tests.llm.corpus import with_conflicting_columns


def test_each_stage_handles_injected_and_edge_case_documents(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = {
        name: spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    docs = tables["documents"]
    benchmark_text = tables["benchmark"].first().text
    high_quality_docs = docs.join(
        tables["labels"].filter("quality = 1"), "doc_id", "semi"
    )
    source_rows = (
        high_quality_docs.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .take(7)
    )
    # Take every other word so the synthetic texts aren't near-duplicates of any sample document.
    texts = [" ".join(row.text.split()[::2]) for row in source_rows]
    injected = {
        -1: texts[0],
        -2: texts[0],
        -3: f"{texts[0]} the",
        -4: f"{texts[1]} {benchmark_text} {texts[2]}",
        **{-5 - i: f"The of the.\n{text}" for i, text in enumerate(texts[3:6])},
        -8: None,
        -9: "",
        None: texts[6],
    }
    rows = [(doc_id, text, "en", "planted", None) for doc_id, text in injected.items()]
    docs = docs.union(
        create_small_dataframe(spark, [*rows, rows[3]], docs.schema.toDDL())
    )
    docs = tables["documents"] = with_conflicting_columns(
        docs, "keep", "page", "row", "digest"
    )
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_outputs = []

    def stored_spy(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [output.dtypes for output in stage_outputs[:-1]] == [docs.dtypes] * 4
    filtered, stripped, deduplicated, decontaminated = (
        dict(output.select("doc_id", "text").collect()) for output in stage_outputs[:-1]
    )
    assert injected.keys() - filtered.keys() == {-8, -9}
    assert [stripped[doc_id] for doc_id in (-5, -6, -7)] == texts[3:6]
    assert injected.keys() & deduplicated.keys() == {-3, -4, -5, -6, -7, None}
    assert injected.keys() & decontaminated.keys() == {-3, -5, -6, -7, None}
    assert len(tokens) == len(decontaminated) > 0.6 * docs.count()
    assert all(
        row.lossless and len(row.token_bytes) == 4 * row.n_tokens for row in tokens
    )


def test_empty_input_returns_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
