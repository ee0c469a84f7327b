from collections import Counter

import corpus_pipeline
from martwright.llm.corpus import DOCUMENT_COLUMNS, read_table, store
from martwright.llm.queries import BYTE_TOKENIZER, quality_scores
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_most_documents_and_pack_the_result(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir))
        output_ids, input_ids = (
            Counter(sorted_rows(df.select("doc_id"))) for df in (docs_df, input_df)
        )
        assert docs_df.dtypes == input_df.dtypes, name
        assert (
            output_ids <= input_ids and output_ids.total() > 0.7 * input_ids.total()
        ), name

    rows = sorted_rows(docs_df.select("doc_id", "text"))
    assert len({text for _, text in rows}) == len(rows)
    packed_lengths_df = (
        pack_stage(spark, docs_df, data_dir).groupBy("doc_id").sum("length")
    )
    expected = [
        (doc_id, len(reference_token_ids(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in rows
    ]
    assert sorted_rows(packed_lengths_df) == expected


def test_every_filter_drops_some_raw_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    output_ids_by_stage = {
        name: sorted_rows(stage(spark, docs_df, data_dir).select("doc_id"))
        for name, stage in corpus_pipeline.STAGES[:-1]
    }
    assert max(map(len, output_ids_by_stage.values())) < docs_df.count()
    accepted_df = quality_scores(spark, data_dir).filter("predicted = 1")
    assert output_ids_by_stage["quality_classifier"] == sorted_rows(
        accepted_df.select("doc_id")
    )


def test_classifier_preserves_full_rows_without_shuffle(spark, samples, capsys):
    data_dir = str(samples / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    filtered_df = corpus_pipeline.apply_quality_ranker(
        spark, with_conflicting_columns(docs_df.union(docs_df)), data_dir
    )
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    accepted_df = docs_df.join(
        quality_scores(spark, data_dir).filter("predicted = 1"), "doc_id", "semi"
    )
    assert Counter(sorted_rows(filtered_df)) == Counter(2 * sorted_rows(accepted_df))


def test_mixing_keeps_tiny_sources(spark, tmp_path):
    sources = ["large"] * 9996 + ["small"] * 3 + ["tiny"]
    rows = [
        (doc_id, "x" * 4096, None, source, 4096)
        for doc_id, source in enumerate(sources)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_small_df(spark, rows, SCHEMA), str(tmp_path)
    )
    source_counts = Counter(dict(mixed_df.groupBy("source").count().collect()))
    assert (
        source_counts["tiny"] == 1
        and source_counts["small"] == 3
        and source_counts.total() >= 5000
    )


def test_every_stage_handles_edge_case_rows(spark, samples):
    rows = [
        (*row, None, [None, "web"][i % 2], None) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    docs_df = with_conflicting_columns(create_small_df(spark, rows * 2, SCHEMA))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs_df, str(samples / "sf0.001")).toArrow()
        assert set(result["doc_id"].to_pylist()) <= {
            doc_id for doc_id, _ in EDGE_CASE_ROWS
        }, name
        assert (
            name == "best_fit_packing" or tuple(result.column_names) == DOCUMENT_COLUMNS
        )


def test_empty_documents_and_labels(spark, tmp_path):
    for name, schema in ("documents", SCHEMA), ("labels", "doc_id bigint, quality int"):
        create_small_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
