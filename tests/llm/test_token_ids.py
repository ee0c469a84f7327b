import random
from itertools import pairwise

import pyarrow as pa
import pytest

from martwright.llm.kernels import token_ids
from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from martwright.llm.tokenizer_files import read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_ids_match_reference_tokenizer_for_low_code_points_and_full_cache(
    name, monkeypatch
):
    monkeypatch.setattr(token_ids, "CACHE_BYTES", 50_000)
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(0x900)]
    # Synthetic inputs: each character in several contexts, plus random strings.
    texts = [f"a{char}b {char} {char}{char}, A{char}.{char}e" for char in chars]
    texts += [
        "".join(rng.choices(chars + [*" .,\n'aeS"] * 100, k=40)) for _ in range(1000)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    tokenizer = token_ids.CachingTokenizer(read_tokenizer(name))
    for batch in texts, texts[::-3], [""]:
        ids, offsets = tokenizer.encode(
            pa.array([text.encode() for text in batch]), end_id=2
        )
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [[*reference_token_ids(name, text), 2] for text in batch]
