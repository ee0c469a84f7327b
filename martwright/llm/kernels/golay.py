"""SimHash fingerprints and Golay-code bucket keys for finding near-duplicates.

The binary Golay code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords, to which it decodes. A word and its one-bit neighbours decode to at most six
distinct codewords.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, two of
the segments differ in at most two bits combined, so one bit flip in each fingerprint makes these
segments equal. A key is therefore the codewords of two segments after at most one flip. This gives
at most 11 keys per segment pair, with no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from martwright.kernels.graphs import label_components
from martwright.llm.kernels.batches import iter_group_aligned_batches

MAX_DISTANCE = 4
SHINGLE_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (bit offset, width)
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
GENERATOR_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SHINGLES_PER_BATCH = 1 << 16
EDGES_PER_BATCH = 1 << 20


def compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return a text's little-endian SimHash: the bits set in over half of its shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the fingerprints of a binary column as signed 64-bit integers."""
    packed = b"".join(
        compute_fingerprint(text.as_py(), shingle_words) for text in texts
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns that reach codewords within four bits, nearest first.

    If only one codeword is in range, its pattern fills all six entries.
    """
    flips = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in flips], np.int32)
    syndromes = _compute_syndromes(patterns)
    return np.stack(
        [np.resize(patterns[syndromes == s], 6) for s in range(1 << CHECK_BITS)]
    )


CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of each 23-bit word's nearest codeword and its neighbours' five others."""
    return (words[:, None] ^ CORRECTION_TABLE[_compute_syndromes(words)]) >> CHECK_BITS


def compute_bucket_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a sorted row of 33 bucket keys per fingerprint, which may contain duplicates."""
    codewords = [
        find_nearby_codewords(fingerprints >> offset & (1 << width) - 1)
        for offset, width in SEGMENTS
    ]
    keys = []
    for table, (left, right) in enumerate(combinations(codewords, 2)):
        left = (table << INDEX_BITS | left) << INDEX_BITS
        keys += [left | right[:, :1], left[:, :1] | right[:, 1:]]
    return np.sort(np.hstack(keys))


def bucket_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each fingerprint (``node``) into one row per distinct key (``bucket``)."""
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        keys = compute_bucket_keys(fingerprints)
        is_distinct = np.diff(keys, prepend=-1) > 0
        yield pa.record_batch(
            {
                "node": fingerprints.repeat(is_distinct.sum(1)),
                "bucket": keys[is_distinct],
            }
        )


def link_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances in each tile, and yield only the edges needed to connect matches."""
    for rows, bounds in iter_group_aligned_batches(batches, ["bucket", "tile"]):
        fingerprints = rows["node"].to_numpy()
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        sources = [fingerprints[:0]]
        targets = [fingerprints[:0]]
        num_buffered = 0
        active = np.arange(len(fingerprints))
        for offset in range(1, np.diff(bounds).max()):
            active = active[active + offset < tile_end[active]]
            left = fingerprints[active]
            right = fingerprints[active + offset]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            sources.append(left[is_match])
            targets.append(right[is_match])
            num_buffered += len(sources[-1])
            if num_buffered > EDGES_PER_BATCH:
                nodes, roots = label_components(
                    np.concatenate(sources), np.concatenate(targets)
                )
                sources = [nodes]
                targets = [roots]
                num_buffered = 0
        nodes, roots = label_components(
            np.concatenate(sources), np.concatenate(targets)
        )
        yield pa.record_batch({"a": nodes, "b": roots})
