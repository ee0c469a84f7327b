"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts its tokens.

Three stages run in sequence, and a state consists of the input that each stage has buffered:

1. The matcher buffers a prefix of a special token.
2. The splitter pre-tokenizes text into words. It tracks the current word's character class, and
   buffers a whitespace character or contraction prefix until the following input resolves it.
3. The merger buffers the bytes of the current word whose tokenization could still change.

A transition consumes one character and emits the number of finalized tokens. The full transition
table would be too large, so transitions are compiled lazily on first use.
"""

import json
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

END_MARKER = "\ud800"  # end of text; decoded text never contains a surrogate
SPLIT_MARKER = "\ud801"  # end of word
START_STATE = 0
LETTER, NUMBER, OTHER, SPACE = (
    "a",
    "1",
    "!",
    " ",
)  # one representative character per class
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

SYMBOL_BITS = 21
TABLE_BITS = 22
MAX_TRANSITIONS = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def check_compilable(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer uses features that the transducer does not support."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    special_tokens = [token["content"] for token in added_tokens]
    if (
        config["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(token[option] for token in added_tokens for option in token_options)
        or any(a != b and a in b for a in special_tokens for b in special_tokens)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


def _proper_prefixes(strings) -> set[str]:
    return {string[:size] for string in strings for size in range(len(string))}


class CountingTransducer:
    """Token counter with integer states, in ``START_STATE`` initially and after ``END_MARKER``."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._special_starts = _proper_prefixes(self._specials) | {""}
        self._token_starts = _proper_prefixes(
            tokenizer.get_vocab(with_added_tokens=False)
        )
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point and return the next states and token counts."""
        keys = states << SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - TABLE_BITS).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses, 0] = keys[misses]
            entries[misses, 1] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1] >> 32, entries[:, 1] & 0xFFFFFFFF

    def walk(self, state: int, symbols: list[int]) -> tuple[int, int]:
        """Consume code points sequentially and return the final state and total token count."""
        num_tokens = 0
        for symbol in symbols:
            state, num_emitted = divmod(
                self._transition(state << SYMBOL_BITS | symbol), 1 << 32
            )
            num_tokens += num_emitted
        return state, num_tokens

    def bound_memory(self, state: int) -> int:
        """Reset the caches if over ``MAX_TRANSITIONS`` and return the current id of ``state``."""
        state_tuple = self._states[state]
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        return self._number(state_tuple)

    def _forget(self) -> None:
        self._states, self._numbers, self._transitions, self._characters = (
            [],
            {},
            {},
            {},
        )
        # Direct-mapped cache of recent transitions, for vectorized lookups in NumPy.
        self._table = np.full((1 << TABLE_BITS, 2), -1)
        self._number(("", "", "", ""))

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            next_state, num_tokens = self._compile(self._states[state], chr(symbol))
            self._transitions[key] = self._number(next_state) << 32 | num_tokens
        return self._transitions[key]

    def _compile(self, state: tuple, char: str) -> tuple[tuple, int]:
        special_prefix, word_class, buffer, pending = state
        special_prefix, plain_text, num_tokens = self._match(special_prefix + char)
        for plain_char in plain_text:
            word_class, buffer, output = self._split(word_class, buffer, plain_char)
            for output_char in output:
                pending, num_emitted = self._merge(pending, output_char)
                num_tokens += num_emitted
        return (special_prefix, word_class, buffer, pending), num_tokens

    def _match(self, text: str) -> tuple[str, str, int]:
        """Return any partial special token, the plain text before it, and the match count."""
        for start in range(len(text)):
            if text[start:] in self._specials:
                return "", text[:start] + END_MARKER, 1
            if text[start:] in self._special_starts:
                return text[start:], text[:start], 0
        return "", text, 0

    def _split(self, word_class: str, buffer: str, char: str) -> tuple[str, str, str]:
        """Return the current word's class, the updated buffer, and output with split markers."""
        char_class = self._describe(char)[0]
        if not buffer:
            separator = "" if char_class == word_class else SPLIT_MARKER
            if char == END_MARKER:
                return "", "", SPLIT_MARKER
            if char_class == SPACE or (char == "'" and separator):
                return char_class, char, separator
            return char_class, "", separator + char

        if word_class != SPACE:
            if buffer + char in CONTRACTIONS:
                return "", "", buffer + char + SPLIT_MARKER
            if any(
                contraction.startswith(buffer + char) for contraction in CONTRACTIONS
            ):
                return word_class, buffer + char, ""
            output, replay_chars = "'", buffer[1:] + char
        elif char_class == SPACE or char == END_MARKER:
            output, replay_chars = buffer, char
        elif buffer == " ":
            return char_class, "", SPLIT_MARKER + buffer + char
        else:
            output, replay_chars = SPLIT_MARKER + buffer, char

        buffer = ""
        for char in replay_chars:
            word_class, buffer, emitted = self._split(word_class, buffer, char)
            output += emitted
        return word_class, buffer, output

    def _merge(self, pending: str, char: str) -> tuple[str, int]:
        """Consume a character or split marker; return the pending bytes and finalized token count.

        For any continuation of the word, a token boundary falls at some offset where the remaining
        pending bytes are a token prefix, and the text before a boundary tokenizes independently.
        The common prefix of the tokenizations at all such offsets is therefore final.
        """
        if char == SPLIT_MARKER:
            return "", len(self._model.tokenize(pending))
        text = pending + self._describe(char)[1]
        if text in self._token_starts:
            return text, 0
        offsets = [
            end for end in range(len(text) + 1) if text[end:] in self._token_starts
        ]
        tokenizations = [
            [token.value for token in self._model.tokenize(text[:end])]
            for end in offsets
        ]
        final_tokens = commonprefix(tokenizations)
        return text[sum(map(len, final_tokens)) :], len(final_tokens)

    def _describe(self, char: str) -> tuple[str, str]:
        """Return a character's class and byte-level encoding by probing the pre-tokenizer."""
        if char == END_MARKER:
            return "", ""
        if char not in self._characters:
            pre_tokenize = self._pre_tokenizer.pre_tokenize_str
            matching_classes = (
                c for c in (LETTER, NUMBER, OTHER) if len(pre_tokenize(c + char)) == 1
            )
            self._characters[char] = (
                next(matching_classes, SPACE),
                pre_tokenize(char)[0][0],
            )
        return self._characters[char]
