"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word.

Texts are split only where the tokenizer is guaranteed to split, so concatenating the ids of the
parts gives exactly the ids of the full text. Tokenizers without that guarantee get unsplit texts.
"""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from martwright.llm.kernels.batches import (
    flatten_binary_array,
    get_or_build_cached,
    positions_in_runs,
    split_batches_by_bytes,
    build_binary_array,
)

TEXT_BYTES_PER_BATCH = 6 << 20
WORDS_PER_CALL = 4096
CACHE_BYTES = 48 << 20

# Normalizers and pre-tokenizers that never use context across this module's split points.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORDWISE_PRE_TOKENIZERS = (
    [{**BYTE_LEVEL, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**BYTE_LEVEL, "use_regex": False},
    ],
)

UNKNOWN, VISIBLE, LETTER, NEVER = range(4)
# Split before these characters if the preceding character's class is at least the given value.
SPLIT_BEFORE = {" ": VISIBLE, "\n": VISIBLE, ".": LETTER, ",": LETTER}


def _is_wordwise(config: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    def is_split_safe(token: dict) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (uses_context or set(token["content"]) & set(SPLIT_BEFORE))

    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in WORDWISE_PRE_TOKENIZERS
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _ending_kinds() -> np.ndarray:
    """Map each byte pair to its last character's class (``UNKNOWN`` if longer than two bytes)."""
    char_classes = np.full((256, 256), UNKNOWN, np.uint8)
    for char in map(chr, range(0x800)):
        *lead_bytes, last_byte = char.encode()
        # Dotted capital I lowercases to a letter and a combining mark, which joins the next piece.
        char_class = (
            LETTER if char.lower().isalpha() else UNKNOWN if char.isspace() else VISIBLE
        )
        char_classes[lead_bytes or slice(None), last_byte] = char_class
    return char_classes


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and each simple letter to its pre-tokenized form, for a wordwise tokenizer.

    A simple letter has at most two bytes and normalizes to one letter. Simple letters never
    compose, so a run of them forms one pre-token that can be translated letter by letter. The
    mapping is empty if an added token could occur inside such a run.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(token.isalpha() or normalize(token).isalpha() for token in added_tokens):
        return {}
    translation_table = {}
    for char in map(chr, range(0x800)):
        normalized = normalize(char)
        if char == " " or (
            char.isalpha() and normalized.isalpha() and len(normalized) == 1
        ):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            translation_table[ord(char)] = "".join(piece for piece, _ in pieces)
    return translation_table


class CachingTokenizer:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._ending_kinds = _ending_kinds()
        split_before = SPLIT_BEFORE if _is_wordwise(json.loads(definition)) else {}
        self._needed_kinds = bytes(
            split_before.get(chr(byte), NEVER) for byte in range(256)
        )
        self._spellings = _spellings(self._library) if split_before else {}
        letters = "".join(map(chr, self._spellings)).strip()
        self._simple_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column as flat token ids and offsets, with ``end_id`` after each text."""
        data, text_offsets = flatten_binary_array(texts)
        split_offsets = self._cuts(data, text_offsets)
        ids = self._ids_of(build_binary_array(data, split_offsets))
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        min_classes = np.frombuffer(
            data.tobytes().translate(self._needed_kinds), np.uint8
        )
        candidates = np.flatnonzero(min_classes[2:] != NEVER) + 2
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = (
            self._ending_kinds[data[candidates - 2], data[candidates - 1]]
            >= min_classes[candidates]
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Evict the newer half: in insertion order, the older half has nearly all the common words.
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        encoded = words.dictionary_encode()
        # Build the hash table over this batch's words, which are far fewer than the cached words.
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        starts = range(0, len(misses), WORDS_PER_CALL)
        new_ids = [
            self._ask_library(misses[start : start + WORDS_PER_CALL])
            for start in starts
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Simple words bypass preprocessing, which costs more than the model."""
        tokenize = self._library.model.tokenize
        is_simple = self._simple_word.fullmatch
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if is_simple(word)
                else self._library.encode(word, add_special_tokens=False).ids
            )
            for word in (raw.decode(errors="replace") for raw in words.to_numpy(False))
        ]
        return pa.array(ids, self._ids.type)


def encode_documents(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``text`` into ``ids``, a binary column of serialized ``id_type`` arrays."""
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        ids, offsets = get_or_build_cached(shared, CachingTokenizer).encode(
            batch["text"], end_id
        )
        encoded = build_binary_array(ids.astype(id_type), offsets)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": encoded})


def encode_pieces(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``text`` into pieces of ``capacity`` ids. Only the first may be shorter."""
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        ids, offsets = get_or_build_cached(shared, CachingTokenizer).encode(
            batch["text"], end_id
        )
        counts = -(-np.diff(offsets) // capacity)
        doc_index = np.arange(len(counts)).repeat(counts)
        piece_index = positions_in_runs(counts)
        bounds = np.append(
            0, offsets[doc_index + 1] - (counts[doc_index] - 1 - piece_index) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_index],
                "length": np.diff(bounds),
                "ids": build_binary_array(ids.astype("<u4", copy=False), bounds),
            }
        )
