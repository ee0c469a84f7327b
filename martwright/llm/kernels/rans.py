"""Static rANS entropy coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's token ids are assigned to lanes round-robin. Each lane has a 63-bit state, all lanes
advance in lockstep, and they share one stream of 32-bit words. A checkpoint stores the lane states
and stream offset at the start of a segment, plus a checksum of the segment's ids, so every segment
can be decoded and verified independently.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from martwright.llm.kernels.batches import (
    flatten_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
    build_binary_array,
)

STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
SEGMENT_STEPS = 256
SLOTS_PER_ID = 32


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Only unused ids get frequency 0."""
    num_used = np.count_nonzero(counts)
    num_slots = 1 << (SLOTS_PER_ID * int(num_used)).bit_length()
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (num_slots - num_used)).astype(np.int64) + (
        counts > 0
    )
    frequencies[counts.argmax()] += num_slots - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a single frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies).astype(np.uint64)
        self._owners = np.arange(len(frequencies), dtype=np.uint32).repeat(frequencies)

    def encode(self, ids: np.ndarray) -> dict:
        """Encode non-empty ``ids`` as a block of ``n_tokens``, ``checkpoints`` and ``payload``."""
        num_lanes = min(MAX_LANES, -(-len(ids) // SEGMENT_STEPS))
        ids_by_step = (
            np.pad(ids, (0, -len(ids) % num_lanes), "edge")
            .astype("<u4")
            .reshape(-1, num_lanes)
        )
        states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
        words, cursor, checkpoints = [], 0, []
        # The decoder undoes these steps in reverse order, so it reads the stream from the end.
        for step in reversed(range(len(ids_by_step))):
            frequencies = self._frequencies.take(ids_by_step[step])
            renorm_lanes = np.flatnonzero(states >> 63 - self._bits >= frequencies)
            words.append(states[renorm_lanes].astype("<u4"))
            cursor += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotients, remainders = np.divmod(states, frequencies)
            states = (
                (quotients << self._bits)
                + remainders
                + self._first_slots.take(ids_by_step[step])
            )
            if step % SEGMENT_STEPS == 0:
                checksum = zlib.crc32(ids_by_step[step : step + SEGMENT_STEPS])
                state_bytes = states.astype("<u8").tobytes()
                checkpoints.append(
                    {"states": state_bytes, "cursor": cursor, "checksum": checksum}
                )
        payload = np.concatenate(words).tobytes()
        return {
            "n_tokens": len(ids),
            "checkpoints": checkpoints[::-1],
            "payload": payload,
        }

    def decode(
        self, block: dict, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the segments that contain them."""
        stop = block["n_tokens"] if stop is None else stop
        segment_size = SEGMENT_STEPS * len(block["checkpoints"][0]["states"]) // 8
        first = start // segment_size
        last = max(start, stop - 1) // segment_size
        ids = np.concatenate(
            [self._segment(block, index) for index in range(first, last + 1)]
        )
        return ids[start - first * segment_size : stop - first * segment_size]

    def _segment(self, block: dict, index: int) -> np.ndarray:
        checkpoint = block["checkpoints"][index]
        words = np.frombuffer(block["payload"], "<u4")
        states = np.frombuffer(checkpoint["states"], "<u8")
        cursor = checkpoint["cursor"]
        remaining_steps = -(-block["n_tokens"] // len(states)) - index * SEGMENT_STEPS
        ids_by_step = np.zeros(
            (min(remaining_steps, SEGMENT_STEPS), len(states)), "<u4"
        )
        for ids in ids_by_step:
            slots = states & (1 << self._bits) - 1
            ids[:] = self._owners.take(slots.view(np.int64))
            states = self._frequencies.take(ids) * (states >> self._bits)
            states += slots - self._first_slots.take(ids)
            renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
            if not len(renorm_lanes) <= cursor <= len(words):
                break
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[cursor - len(renorm_lanes) : cursor]
            )
            cursor -= len(renorm_lanes)
        if zlib.crc32(ids_by_step) != checkpoint["checksum"]:
            raise ValueError(
                f"segment {index} of a token block does not match its checksum"
            )
        return ids_by_step.ravel()


def count_ids(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each ``token`` in the binary column ``ids``."""
    for batch in split_batches_by_bytes(batches, "ids", 8 << 20):
        counts = np.bincount(flatten_binary_array(batch["ids"])[0].view(id_type))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def encode_blocks(
    batches: Iterator[pa.RecordBatch],
    frequencies: Broadcast,
    id_type: str,
    block_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Encode the documents of one ``part`` into blocks, in order and without splitting any."""
    codec = RansCodec(frequencies.value)
    id_bytes = np.dtype(id_type).itemsize
    offset = 0
    for batch in split_batches_by_bytes(batches, "ids", block_tokens * id_bytes):
        data, bounds = flatten_binary_array(batch["ids"])
        block = codec.encode(data.view(id_type))
        block["part"], block["offset"] = batch["part"][0].as_py(), offset
        block["doc_ids"], block["lengths"] = (
            batch["doc_id"].to_pylist(),
            np.diff(bounds) // id_bytes,
        )
        offset += block["n_tokens"]
        yield pa.RecordBatch.from_pylist([block], schema)


def decode_blocks(
    batches: Iterator[pa.RecordBatch], frequencies: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Decode blocks into documents. Each ``offset`` must be relative to the start of the store."""
    codec = RansCodec(frequencies.value)
    for batch in batches:
        for row in range(len(batch)):
            [block] = batch.slice(row, 1).to_pylist()
            bounds = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": block["offset"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": build_binary_array(codec.decode(block), bounds),
                }
            )
