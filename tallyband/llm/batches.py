"""Executor-side helpers that the corpus operators use to process Arrow batches of texts or vectors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text processing uses tens of bytes per character, so this bounds task memory regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most the size of their last row."""
    row_sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(row_sizes)])]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of bounded ``text`` size, then release unused Arrow memory."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert ``counts`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def byte_pairs(data: bytes) -> np.ndarray:
    """Encode each pair of adjacent bytes as a ``uint16``, with the first as the high byte."""
    values = np.frombuffer(data, np.uint8)
    return values[:-1].astype(np.uint16) << 8 | values[1:]


def split_into_words(
    texts: list[str], is_boundary: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at the ``byte_pairs`` flagged by ``is_boundary``, which must never split a multi-byte character.

    Returns the words of all texts in order, and each text's offsets into that array.
    """
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    text_starts = counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
    boundary_mask = np.ones(len(data) + 1, bool)
    boundary_mask[1:-1] = is_boundary(byte_pairs(data))
    boundary_mask[text_starts] = True
    starts = np.flatnonzero(boundary_mask)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(starts, text_starts)


def concat_word_ids(word_ids: pa.ListArray, text_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word ids into one list per text, using the offsets from ``split_into_words``."""
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(text_offsets), word_ids.values
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal length to a ``float64`` matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and prevents overflow when squaring.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
