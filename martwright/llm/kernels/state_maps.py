"""Data-parallel execution of a counting transducer over text chunks (Mytkowicz et al., 2014).

A chunk's state map gives the exit state and emitted token count for each candidate entry state.
Map composition is associative, so a parallel prefix scan yields the cumulative token count at the
end of every chunk. Chunk boundaries may fall anywhere, even inside a word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from martwright.llm.kernels.batches import (
    lengths_to_offsets,
    get_or_build_cached,
    split_batches_by_bytes,
)
from martwright.llm.kernels.transducer import (
    END_MARKER,
    START_STATE,
    CountingTransducer,
)

CHARS_PER_BATCH = 2 << 20
LOOKBACK_CHARS = 16


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, num_emitted = transducer.step(states, symbols)
        counts += num_emitted
    return states, counts


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry states, exit states and token counts, each with one row per chunk.

    Each map covers two entry states: one predicted from a short lookback, and the actual exit
    state of the previous chunk. Both passes are vectorized across chunks. If the two still differ
    after a whole chunk, as in a long run of one letter, the actual state is propagated
    sequentially, which takes time linear in the length of that run.
    """
    lookback_states, _ = _run_transducer(
        transducer, np.full(len(chunks) - 1, START_STATE), chunks[:-1, -LOOKBACK_CHARS:]
    )
    predicted = np.append(initial_state, lookback_states)
    speculative = np.stack([predicted, *_run_transducer(transducer, predicted, chunks)])

    mispredicted = 1 + np.flatnonzero(speculative[1, :-1] != predicted[1:])
    prev_exits = speculative[1, mispredicted - 1]
    corrected = speculative.copy()
    corrected[:, mispredicted] = prev_exits, *_run_transducer(
        transducer, prev_exits, chunks[mispredicted]
    )
    cursor = 0
    for start in mispredicted.tolist():
        if start <= cursor:
            continue
        state = int(corrected[1, start])
        cursor = start + 1
        while cursor < len(chunks) and state != predicted[cursor]:
            next_state, num_tokens = transducer.walk(state, chunks[cursor].tolist())
            corrected[:, cursor] = state, next_state, num_tokens
            state, cursor = next_state, cursor + 1
    return tuple(np.stack([speculative, corrected], axis=-1))


def prefix_scan(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps in a logarithmic number of steps.

    ``targets[c, k]`` is the entry index in chunk ``c + 1`` reached from entry ``k`` of chunk ``c``.
    """
    targets, counts = targets.copy(), counts.copy()
    for level in range((len(targets) - 1).bit_length()):
        stride = 1 << level
        indices = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], indices, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], indices, axis=1)
    return targets, counts


def count_tokens(
    transducer: CountingTransducer, texts: Sequence[str], chunk_chars: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    chunk_counts = [len(text) // chunk_chars + 1 for text in texts]
    stream = "".join(
        text.ljust(n * chunk_chars, END_MARKER) for text, n in zip(texts, chunk_counts)
    )
    window_chars = chunk_chars * -(-CHARS_PER_BATCH // chunk_chars)
    state = START_STATE
    running_totals = [np.zeros(1, np.int64)]
    for start in range(0, len(stream), window_chars):
        symbols = stream[start : start + window_chars].encode(
            "utf-32-le", "surrogatepass"
        )
        chunks = np.frombuffer(symbols, "<u4").reshape(-1, chunk_chars)
        entries, exits, counts = build_state_maps(
            transducer, chunks, transducer.bound_memory(state)
        )
        next_entries = np.vstack([entries[1:], exits[-1:]])
        targets = (exits[:, :, None] == next_entries[:, None, :]).argmax(axis=2)
        targets, counts = prefix_scan(targets, counts)
        state = exits[-1, targets[-1, 0]]
        running_totals.append(running_totals[-1][-1] + counts[:, 0])
    return np.diff(np.concatenate(running_totals)[lengths_to_offsets(chunk_counts)])


def count_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``n_bytes`` and ``n_tokens`` for each document's ``text``."""
    for batch in split_batches_by_bytes(batches, "text", 4 * CHARS_PER_BATCH):
        transducer = get_or_build_cached(shared, CountingTransducer)
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": count_tokens(transducer, texts, chunk_chars),
            }
        )
