from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, overlay

from martwright.llm.queries import WORD_TOKENIZER
from martwright.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_dicts, session_settings


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "one id", "empty"]
)
def test_round_trip_preserves_token_ids_in_document_order(spark, tmp_path, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_documents_df(spark, rows), str(tmp_path), WORD_TOKENIZER, 2, 500
        )
    stored_rows = sorted(
        collect_dicts(read_token_store(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    expected = [
        (doc_id, pack_token_ids([*reference_token_ids(WORD_TOKENIZER, text), 2]))
        for doc_id, text in rows
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in stored_rows) == Counter(
        expected
    )
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    offset = 0
    for row in stored_rows:
        assert (row["start"], 4 * row["n_tokens"]) == (offset, len(row["ids"]))
        offset += row["n_tokens"]


def test_read_fails_on_corrupt_block(spark, tmp_path):
    valid_dir = tmp_path / "sound"
    corrupt_dir = tmp_path / "damaged"
    write_token_store(
        make_documents_df(spark, [(1, generate_text(1, 20_000))]),
        str(valid_dir),
        WORD_TOKENIZER,
        2,
    )
    for name in "frequencies", "parts", "blocks":
        df = spark.read.parquet(str(valid_dir / name))
        if name == "blocks":
            # Deliberately corrupt the payload.
            df = df.withColumn("payload", overlay("payload", lit(b"oops"), 100))
        df.write.parquet(str(corrupt_dir / name))
    with pytest.raises(PythonException):
        read_token_store(spark, str(corrupt_dir)).collect()
