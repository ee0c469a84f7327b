"""Small test corpora. All text is synthetic."""

import random
import struct
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm.tokenizer_files import read_tokenizer
from martwright.sources.scratch import create_small_df

WORDS = [
    a + b + c
    for a in "bdkmst"
    for b in ("a", "ei", "o", "ü")
    for c in ("l", "n", "rk", "st")
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    base block bucket component_id fingerprint ids kept length lines n_tokens node offset pattern
    row score slot start steps stream training
""".split()


def generate_text(seed: int, num_words: int) -> str:
    words = random.Random(seed).choices(WORDS, k=num_words)
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ÄB Cd ef  GH",
    "it's we'll  they'RE 12345 ...\n\n\n  end  ",
    "日本語のテキスト。 é 😀😀 \x00   \x1c\x85",
    "a<|endoftext|>b <|startoftext|> <|endoftext|",
    "x" * 5000,
    "again and " * 400,
    generate_text(0, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    *((100 + seed, generate_text(seed, 20 + 7 * seed)) for seed in range(1, 30)),
    (2**40, generate_text(40, 50)),
    (2**40, generate_text(40, 50)),
    (2**40, generate_text(41, 50)),
    (None, generate_text(42, 50)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return (
        _load_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def min_reachable_ids(ids: list, neighbours: list[list[int]]) -> list:
    """Return the minimum non-null id in each row's connected component.

    ``neighbours`` is an adjacency list of row indices.
    """
    min_ids = {}
    for start in range(len(ids)):
        if start in min_ids:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for index in frontier for neighbour in neighbours[index]
            } - component
        non_null_ids = [ids[index] for index in component if ids[index] is not None]
        min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[index] for index in range(len(ids))]
