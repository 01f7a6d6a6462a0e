"""NumPy and Arrow helpers for vectorized batch processing on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per chunk. A single longer text is processed whole.
CHUNK_BYTES = 1 << 20

# Hashing is vectorized, eight bytes per step, up to this length. Longer spans use xxHash.
SHORT_SPAN_BYTES = 48

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that mixes all bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return splitmix64_mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span; spans with equal content get equal hashes."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], blocks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    data_start = np.frombuffer(values.buffers()[1], np.int64)[values.offset]
    return values.buffers()[2].slice(data_start, offsets[-1]).to_pybytes(), offsets


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split a batch at row boundaries into chunks of about ``limit`` bytes."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(run_start_mask(start_offsets // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``limit`` bytes from each batch, without splitting any text."""
    for texts in batches:
        for chunk_slice in chunk_slices(texts, limit):
            yield texts[chunk_slice]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with about ``limit`` bytes of ``text``, without splitting any text."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], limit):
            yield batch[chunk_slice]
