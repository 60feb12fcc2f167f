"""Splitting and hashing the words of a batch of texts inside a task, without a loop over words."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels work on this much text at a time, which keeps their arrays small and within the cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 13

WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or blobs into runs of at most ``max_bytes``. A longer one is a run of its own."""
    ends = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


class Words:
    """The words of some texts, as byte ranges of ``data``, in which a line feed ends each text.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` begins at byte ``offsets[j]`` and has the
    words from ``first_word[j]`` up to ``first_word[j + 1]``. The line feed must be a separator.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        ended = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.data, self.offsets = flatten_binary_array(ended)
        edges = np.flatnonzero(np.diff(self.is_among(separators), prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.first_word = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first_word)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def is_among(self, members: bytes) -> np.ndarray:
        """For each byte of ``data``, whether it is one of ``members``."""
        table = bytes(byte in members for byte in range(256))
        return np.frombuffer(self.data.translate(table), dtype=bool)

    def values(self) -> pa.Array:
        return extract_byte_ranges(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, taken eight at a time."""
        lanes = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        sizes = self.ends - self.starts
        sums = lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        sums += sizes.view(np.uint64) * _HASH_MULTIPLIER

        long = np.flatnonzero(sizes > 8)
        n_more = (sizes[long] - 1) // 8
        skipped = 8 * ragged_range(np.ones_like(long), n_more)
        at = np.repeat(self.starts[long], n_more) + skipped
        more = (
            lanes[at]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(self.ends[long], n_more) - at, 8)]
        )
        more = splitmix64_finalize(more + skipped.view(np.uint64) * _HASH_MULTIPLIER)
        sums[long] += np.add.reduceat(more, sizes_to_offsets(n_more)[:-1])
        return splitmix64_finalize(sums)

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which ``size`` consecutive words of one text begin."""
        return ragged_range(self.first_word[:-1], np.maximum(self.counts - size + 1, 0))


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a binary array back to back, and the offset of each value and of the end."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    data = pa.concat_arrays([values]).buffers()[2]
    return data[: offsets[-1]].to_pybytes() if data else b"", offsets


def make_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """A binary array whose values lie between consecutive byte ``offsets`` of ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array of ranges of ``data``, which must be in order and must not overlap."""
    with_gaps = make_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def make_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """At each position, a hash of the ``size`` hashes from there on, or of as many as are left."""
    return splitmix64_finalize(
        _reduce_windows(hashes, size, lambda a, b: (a ^ a >> 29) * _HASH_MULTIPLIER + b)
    )


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """At each position, the least of the ``size`` values from there on."""
    return _reduce_windows(values, size, np.minimum)


def _reduce_windows(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """Cover ever longer windows by two shorter ones, which may overlap."""
    folded, covered = values.copy(), 1
    while covered < size:
        step = min(covered, size - covered)
        folded[:-step] = combine(folded[:-step], folded[step:])
        covered += step
    return folded


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
