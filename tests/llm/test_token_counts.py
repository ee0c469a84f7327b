import random
from collections import Counter

import pytest

from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from martwright.llm.token_counts import count_document_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, reference_token_ids
from tests.support import sorted_rows

FRAGMENTS = [
    *" \n\t'sdtlvre1.é語😀 ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
    "|>",
]


@pytest.mark.parametrize("chunk_chars", [3, 256])
def test_counts_match_reference_tokenizer(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    texts += [
        "'s".join(map(chr, code_points[i : i + 500]))
        for i in range(0, len(code_points), 500)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 1000))
    counts_df = count_document_tokens(
        make_documents_df(spark, rows), BYTE_TOKENIZER, chunk_chars
    )
    assert Counter(sorted_rows(counts_df)) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in rows
    )


def test_empty_input(spark):
    assert count_document_tokens(make_documents_df(spark, []), BYTE_TOKENIZER).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError):
        count_document_tokens(make_documents_df(spark, []), WORD_TOKENIZER)
