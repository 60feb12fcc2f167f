"""A canonical, length-limited Huffman code, with a bit packer and a table-driven block decoder."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tillroll.llm.words import run_start_mask, sizes_to_offsets, ragged_range

# Limited by the decoder: its table has 2 ** length entries, and it does byte-aligned 32-bit reads.
MAX_CODE_BITS = 24


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, fully defined by its codeword lengths.

    ``lengths[id]`` is the bit length of an id's codeword, or 0 if the id is unused. Codewords are
    assigned in ascending order of length, then id.
    """

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code for ``counts`` with codewords of at most ``max_bits`` bits."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        lengths = np.zeros(len(counts), dtype=np.int64)
        lengths[used_ids] = (
            _package_merge(counts[used_ids], max_bits) if len(used_ids) > 1 else 1
        )
        return cls(lengths)

    @cached_property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of lookup table entries each one occupies."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self.width - self.lengths[ids])

    @cached_property
    def words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a 64-bit integer."""
        ids, n_entries = self._slots
        codewords = np.zeros(len(self.lengths), dtype=np.uint64)
        codewords[ids] = sizes_to_offsets(n_entries)[:-1].view(np.uint64) << (
            64 - self.width
        )
        return codewords

    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table from a ``width``-bit pattern to its first codeword's ``id << 5 | length``."""
        ids, n_entries = self._slots
        table = np.zeros(1 << self.width, dtype=np.uint32)
        table[: n_entries.sum()] = np.repeat(ids << 5 | self.lengths[ids], n_entries)
        return table

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray, ids_per_block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bit-pack consecutive id sequences of the given ``sizes``, each byte-aligned, MSB first.

        Returns the packed bytes, the byte offset of each sequence, and the checkpoints: the bit
        offset of every block of ``ids_per_block`` ids, relative to the start of its sequence.
        """
        ids = ids.astype(np.intp)
        starts = sizes_to_offsets(sizes)
        unpadded = sizes_to_offsets(self.lengths[ids])
        byte_offsets = sizes_to_offsets((np.diff(unpadded[starts]) + 7) // 8)
        positions = unpadded[:-1] + np.repeat(
            (8 * byte_offsets - unpadded[starts])[:-1], sizes
        )

        # A codeword starts in one 32-bit cell and may overflow into the next.
        cells = positions >> 5
        cell_starts = np.flatnonzero(run_start_mask(cells))
        shifted = self.words[ids] >> (positions & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, cell_starts)
        packed = np.zeros(byte_offsets[-1] // 4 + 2, dtype=np.uint32)
        packed[cells[cell_starts]] = merged >> 32
        packed[cells[cell_starts] + 1] |= merged.astype(np.uint32)

        seq_indices, block_offsets = _locate_blocks(sizes, ids_per_block)
        checkpoints = (
            positions[starts[seq_indices] + block_offsets]
            - 8 * byte_offsets[seq_indices]
        )
        return packed.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: bytes,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
        ids_per_block: int,
    ) -> np.ndarray:
        """Decode the output of ``encode`` back into ids."""
        seq_indices, block_offsets = _locate_blocks(sizes, ids_per_block)
        block_sizes = np.minimum(sizes[seq_indices] - block_offsets, ids_per_block)
        return self.decode_blocks(
            data, 8 * byte_offsets[seq_indices] + checkpoints, block_sizes
        )

    def decode_blocks(
        self, data: bytes, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode any subset of blocks, vectorized across blocks with one table lookup per id."""
        lookahead = np.ndarray(len(data) + 1, ">u4", data + bytes(4), strides=1).astype(
            np.uint32
        )
        positions = bit_offsets.astype(np.int64)
        entries = np.empty((sizes.max(initial=0), len(sizes)), dtype=np.uint32)
        for step_entries in entries:
            bits = lookahead.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self.table.take(bits >> (32 - self.width), out=step_entries, mode="clip")
            positions += step_entries & 31
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> 5


def count_blocks(sizes: np.ndarray, ids_per_block: int) -> np.ndarray:
    return -(-sizes // ids_per_block)


def _locate_blocks(
    sizes: np.ndarray, ids_per_block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's sequence index and its offset, in ids, within that sequence."""
    n_blocks = count_blocks(sizes, ids_per_block)
    seq_indices = np.repeat(np.arange(len(sizes)), n_blocks)
    return seq_indices, ids_per_block * ragged_range(np.zeros_like(n_blocks), n_blocks)


def _package_merge(weights: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal length-limited codeword lengths (Larmore and Hirschberg, 1990).

    ``weights`` must be sorted in ascending order.
    """
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    # A symbol's codeword gains one bit per level where it is among the selected lowest-weight items.
    lengths = np.zeros(len(weights), dtype=np.int64)
    n_selected = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[:n_symbols] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths
