import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from martwright.llm.corpus import read_table
from martwright.llm.line_rules import clean_documents
from martwright.llm.queries import line_rule_verdicts
from martwright.plain_sql import load_sql
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, sorted_rows

# Synthetic website boilerplate.
BOILERPLATE = "Home | Shop | Contact\nAll rights reserved.\nno sentence ends here"


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_line_rule_verdicts_match_reference_sql(spark, samples, tmp_path, rows):
    data_dir = str(samples / "sf0.01" if rows is None else tmp_path)
    if rows is not None:
        make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    with duckdb.connect() as conn:
        conn.register("documents", read_table(spark, data_dir, "documents").toArrow())
        expected = pa.table(conn.sql(load_sql("line_rule_verdicts")))
    assert_same_rows(line_rule_verdicts(spark, data_dir), expected)


def test_removes_failing_lines_and_rejects_document_only_above_threshold(spark):
    body = generate_text(1, 200)[:699]
    suffixes = [BOILERPLATE, "x" * 300, "x" * 301]
    cleaned_df = clean_documents(
        make_documents_df(spark, enumerate(f"{body}\n{suffix}" for suffix in suffixes))
    )
    count_cols = [
        f"{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    ]
    assert sorted_rows(
        cleaned_df.select("doc_id", "clean_text", *count_cols, "kept", "base")
    ) == [
        (0, body, 1, 1, 1, True, "extra"),
        (1, body, 0, 0, 1, True, "extra"),
        (2, body, 0, 0, 1, False, "extra"),
    ]


def test_repeated_word_counts_match_brute_force(spark):
    rng = random.Random(8)
    word_lists = [
        rng.choices(["a", "b", "ab"][: 2 + size % 2], k=size) for size in range(200)
    ]
    expected = []
    for doc_id, words in enumerate(word_lists):
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        expected.append(
            (doc_id, len({i + offset for i in repeat_starts for offset in range(8)}))
        )
    cleaned_df = clean_documents(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert sorted_rows(cleaned_df.select("doc_id", "n_repeat_words")) == expected


def test_plan_has_no_shuffle_or_python_udf(spark, samples, capsys):
    line_rule_verdicts(spark, str(samples / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Exchange", "Python", "Arrow")
    )
