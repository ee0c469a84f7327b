"""Language- and topic-independent text features for separating prose from low-quality text."""

import math
import string
from operator import eq

import numpy as np
import pyarrow as pa

# Each byte class contributes one feature: its fraction of the text's bytes.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "|/\\<>",
    "#*$%&@^~=+_",
    "\"'()[]{}-",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES], float
)
BYTES_PER_BATCH = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Return byte-class and repetition ratios, their square roots, and the log word count."""
    data = np.frombuffer(text, np.uint8)
    words = text.split()
    lines = text.splitlines()
    histogram = np.zeros(256)
    for start in range(0, len(data), BYTES_PER_BATCH):
        histogram += np.bincount(data[start : start + BYTES_PER_BATCH], minlength=256)
    next_words = words[1:]
    repetition_ratios = (
        (len(words) - len(set(words))) / max(len(words), 1),
        sum(map(eq, words, next_words)) / max(len(next_words), 1),
        (len(next_words) - len(set(zip(words, next_words)))) / max(len(next_words), 1),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    )
    ratios = np.append(
        BYTE_CLASS_MATRIX @ histogram / max(len(data), 1), repetition_ratios
    )
    return np.concatenate([ratios, np.sqrt(ratios), [math.log1p(len(words))]])


def feature_lists(texts: pa.Array) -> pa.Array:
    """Return the feature vector of each text in a binary column."""
    return pa.array([features(text.as_py()) for text in texts], pa.list_(pa.float64()))


def sum_weighted_features(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the weighted sum of features for each text in a binary column."""
    return pa.array([features(text.as_py()) @ weights for text in texts], pa.float64())
