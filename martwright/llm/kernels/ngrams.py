"""N-grams as columns of word ids, and the packet format used to shuffle them between tasks.

A block is a stream of tokens from consecutive documents, with a boundary token before the first
document and after each one. The boundary marks the end of one document and is the only context for
the first word of the next.

A block produces one packet per shard, so packets become smaller and more numerous as the corpus
grows. They are therefore encoded and decoded in bulk, at a cost that depends only on the n-grams
they contain. Only whole blocks and shards, which have a fixed size, are compressed individually.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from martwright.llm.kernels.batches import (
    lengths_to_offsets,
    positions_in_runs,
    find_run_bounds,
    split_batches_by_bytes,
)
from martwright.llm.kernels.varints import decode_runs, encode_runs

UNKNOWN_ID = 0
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
PACKET_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "n": pa.int32(), "rows": pa.binary()}
)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Split integer columns into byte planes, drop unused high bytes and compress with zstd."""
    columns = np.ascontiguousarray(columns, "<i8")
    widths = [
        (int(x).bit_length() + 7) // 8 for x in columns.view("<u8").max(1, initial=1)
    ]
    planes = columns.view(np.uint8).reshape(len(columns), -1, 8)
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(planes, widths):
        for plane in column.T[:width]:
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an array with one row per original column."""
    widths = packed[1 : 1 + packed[0]]
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(packed[1 + len(widths) :])
    )
    planes = np.frombuffer(data, np.uint8).reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    indices = (
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    )
    for (column, byte), plane in zip(indices, planes):
        columns[column, :, byte] = plane
    return columns.view("<i8")[:, :, 0]


def filter_rows_by_order(packets: pa.Table, n: int) -> pa.ChunkedArray:
    return packets["rows"].filter(pc.equal(packets["n"], n))


def unpack_order(shard_table: pa.Table, n: int, num_columns: int) -> np.ndarray:
    """Unpack the ``num_columns`` columns that a shard stores for its ``n``-grams."""
    payloads = filter_rows_by_order(shard_table, n).to_pylist()
    return np.hstack([np.empty((num_columns, 0), np.int64), *map(unpack, payloads)])


def encode_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row as one integer key that preserves lexicographic order and equality."""
    keys, *rest = columns
    for column in rest:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def group_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' stable sort indices and the bounds of each sorted group of equal rows."""
    keys = encode_sort_keys(columns)
    # Sorting keys with the row index in the low bits is several times faster than ``argsort``.
    index_bits = len(keys).bit_length()
    indices = np.arange(len(keys))
    order = indices
    for shift in range(0, int(keys.max(initial=1)).bit_length(), 64 - index_bits):
        indexed_keys = keys >> shift << index_bits | indices
        indexed_keys.view(np.uint64).sort()
        permutation = indexed_keys & (1 << index_bits) - 1
        keys = keys[permutation]
        order = order[permutation] if shift else permutation
    return order, find_run_bounds(keys)


def sum_by_key(keys: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> np.ndarray:
    """Sum ``values`` by ``keys``, returning the sorted distinct keys followed by the sums."""
    order, bounds = group_rows(keys)
    first_rows = order[bounds[:-1]]
    sums = [np.diff(lengths_to_offsets(column[order])[bounds]) for column in values]
    return np.stack([*(column[first_rows] for column in keys), *sums])


def find_ngram_indices(table: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the index of each n-gram in the sorted ``table``, or -1 if it is missing."""
    keys = encode_sort_keys(np.hstack([table, ngrams]))
    table_keys = keys[: table.shape[1]]
    query_keys = keys[table.shape[1] :]
    indices = np.searchsorted(table_keys, query_keys)
    return np.where(np.append(table_keys, -1)[indices] == query_keys, indices, -1)


def compute_shard_ids(ngrams: Sequence[np.ndarray], shards: int) -> np.ndarray:
    """Hash n-grams to shards by their last two words, co-locating them with their suffixes."""
    hashes = np.zeros(len(ngrams[0]), np.uint64)
    for column in ngrams[-2:]:
        hashes = (hashes ^ hashes >> 29 ^ column.view(np.uint64)) * GOLDEN_RATIO
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def partition_by_shard(
    block: int, ngrams: Sequence[np.ndarray], values: Sequence[np.ndarray], shards: int
) -> pa.RecordBatch:
    """Partition sorted, distinct n-grams and their values into one packet per shard."""
    shard_ids = compute_shard_ids(ngrams, shards)
    order, bounds = group_rows([shard_ids])
    first_words, *rest = (column[order] for column in (*ngrams, *values))
    # First word ids are sorted within a packet, so delta encoding keeps the values small.
    starts = bounds[:-1]
    deltas = np.diff(first_words, prepend=0)
    deltas[starts] = first_words[starts]
    packets = {
        "block": np.full(len(starts), block),
        "shard": shard_ids[order[starts]],
        "n": np.full(len(starts), len(ngrams), np.int32),
        "rows": encode_runs([deltas, *rest], bounds),
    }
    return pa.record_batch(packets, PACKET_SCHEMA)


def decode_packets(
    packets: pa.Table, n: int, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``n``-gram packets into ``num_columns`` columns and each packet's row bounds."""
    columns, bounds = decode_runs(filter_rows_by_order(packets, n), num_columns)
    prefix_sums = lengths_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(np.diff(bounds))
    return columns, bounds


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks whose ``tokens`` index a per-block ``words`` dictionary."""
    for batch in split_batches_by_bytes(batches, "text", block_bytes):
        texts = pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = pa.concat_arrays(
            [pa.array([""]), word_lists.flatten()]
        ).dictionary_encode()
        # Word 0 is the empty string left by leading or trailing whitespace. Use it as the boundary.
        indices = encoded.indices.to_numpy()[1:]
        offsets = lengths_to_offsets(indices > 0)[word_lists.offsets.to_numpy()]
        tokens = np.insert(indices[indices > 0], offsets, 0)
        lengths = np.diff(offsets) + 1
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[1:][is_training.repeat(lengths)], minlength=len(encoded.dictionary)
        )
        list_columns = {
            "doc_ids": batch["doc_id"],
            "training": is_training,
            "lengths": lengths,
            "words": encoded.dictionary,
            "counts": counts,
        }
        yield pa.record_batch(
            {
                "block": batch["block"][:1],
                "tokens": [pack([tokens])],
                **{
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in list_columns.items()
                },
            }
        )


def apply_word_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    """Add sorted ``word_ids`` to a block and remap its ``tokens`` to indices into them.

    ``known`` maps the dictionary index (``place``) of each in-vocabulary word to its ``word_id``.
    """
    [tokens] = unpack(block["tokens"][0].as_py())
    ids = np.full(tokens.max() + 1, UNKNOWN_ID)
    ids[known["place"].to_numpy()] = known["word_id"].to_numpy()
    ids, ranks = np.unique(ids, return_inverse=True)
    block = block.drop_columns("tokens").append_column(
        "tokens", [[pack([ranks[tokens]])]]
    )
    return block.append_column("word_ids", [[pack([np.diff(ids, prepend=0)])]])


class Block:
    """A decoded row of a blocks table."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row: int = 0):
        self.number = rows["block"][row].as_py()
        [self.tokens] = unpack(rows["tokens"][row].as_py())
        self.word_ids = unpack(rows["word_ids"][row].as_py())[0].cumsum()
        self.lengths = rows["lengths"][row].values.to_numpy()
        is_training = rows["training"][row].values.to_numpy(zero_copy_only=False)
        self.training = np.append(False, is_training.repeat(self.lengths))

    def ngrams(self, n: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted, distinct ``n``-grams and the index of the one ending at each token.

        Tokens with too little context in their document get a sentinel: the last index plus one.
        """
        if n == 1:
            return [self.word_ids], self.tokens
        ends = np.flatnonzero(positions_in_runs(self.lengths) >= n - 2) + 1
        columns = [self.tokens[ends - lag] for lag in reversed(range(n))]
        order, bounds = group_rows(columns)
        first_rows = order[bounds[:-1]]
        ngram_indices = np.full(len(self.tokens), len(first_rows))
        ngram_indices[ends[order]] = np.arange(len(first_rows)).repeat(np.diff(bounds))
        return [self.word_ids[column[first_rows]] for column in columns], ngram_indices


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(batch, row) for batch in batches for row in range(len(batch)))
