from collections import Counter

from martwright.llm.corpus import read_table
from martwright.llm.quality_ranking import (
    fit_ranker,
    preferences_from_labels,
    score_documents,
)
from martwright.llm.queries import quality_scores
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_dicts, sorted_rows


def make_preferences_df(spark, pairs):
    return create_small_df(spark, pairs, "winner bigint, loser bigint")


def test_held_out_recall_is_high_for_both_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labelled_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        sorted_rows(labelled_df.filter("held_out").select("quality", "predicted"))
    )
    for label in 0, 1:
        assert confusion_matrix[label, label] > 9 * confusion_matrix[label, 1 - label]


def test_preferences_ignore_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 0)]
    labels_df = create_small_df(spark, rows, "doc_id bigint, quality int")
    assert sorted_rows(preferences_from_labels(labels_df)) == [(1, 2)]


def test_winners_score_higher_and_lowest_quantile_is_rejected(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    pairs = [(110 + loser, loser) for loser in range(-3, 7)]
    ranker = fit_ranker(
        docs_df, make_preferences_df(spark, [*pairs, (None, 1), (999, 1)])
    )
    rows = collect_dicts(
        score_documents(docs_df, ranker, reject_share=0.4, pass_score=0.7)
    )

    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    strengths = {row["doc_id"]: row["strength"] for row in rows}
    assert all(strengths[winner] > strengths[loser] for winner, loser in pairs)
    threshold = sorted(row["strength"] for row in rows)[int(0.4 * len(rows))]
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["kept"] == (row["strength"] >= threshold) == (row["score"] >= 0.7)


def test_keeps_all_documents_when_preferences_are_empty(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    ranker = fit_ranker(docs_df, make_preferences_df(spark, []))
    assert score_documents(docs_df, ranker, reject_share=0.5).filter(
        "kept"
    ).count() == len(EDGE_CASE_ROWS)
    assert score_documents(make_documents_df(spark, []), ranker).isEmpty()
