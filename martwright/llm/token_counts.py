"""Compute exact token counts without materializing the tokens.

The tokenizer is compiled into a transducer whose transitions emit token counts
(``kernels.transducer``). Each task splits its texts into chunks, processes them in lockstep, and
composes their state maps with a prefix scan (``kernels.state_maps``). No shuffle is required.
"""

from functools import partial

from pyspark.sql import DataFrame

from martwright.llm.corpus import text_bytes, build_schema_with_doc_id
from martwright.llm.kernels.state_maps import count_batches
from martwright.llm.kernels.transducer import check_compilable
from martwright.llm.tokenizer_files import read_tokenizer, broadcast_tokenizer


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 256
) -> DataFrame:
    """Count tokens per document (``doc_id``, ``text``), matching the ``tokenizers`` library.

    The tokenizer must be a byte-level BPE with no normalizer. Special tokens are not added, and any
    that appear in the text count as one token each. ``chunk_chars`` does not affect the result.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates and
    null ids. Empty input produces empty output. Null and empty texts have counts of 0, and long
    texts are not truncated. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    check_compilable(definition)
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, definition)
    return docs.select("doc_id", text_bytes()).mapInArrow(
        partial(count_batches, shared=tokenizer_bc, chunk_chars=chunk_chars),
        build_schema_with_doc_id(docs, "n_bytes bigint, n_tokens bigint"),
    )
