"""Canonical, length-limited Huffman coding of token ids, vectorised with NumPy."""

import numpy as np

# Limits the size of the decoding tables, which have 2 ** (longest code length) entries.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``; unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When two ids have equal
    counts, the smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in up to {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[used_ids].astype(np.int64)
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        selected_is_leaf = is_leaf[:n_selected]
        lengths[used_ids[: selected_is_leaf.sum()]] += 1
        n_selected = 2 * np.count_nonzero(~selected_is_leaf)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id lengths, with codewords ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint64)
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        n_entries = 1 << (self._width - lengths[ids].astype(np.int64))
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = (np.cumsum(n_entries) - n_entries).astype(np.uint64) << (
            64 - self._width
        )
        self._id_table = np.repeat(ids.astype(np.int32), n_entries)
        self._length_table = np.repeat(lengths[ids].astype(np.uint8), n_entries)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the MSB-first bitstream and each block's bit offset."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code word")
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Shift each codeword into a 64-bit window aligned to a 32-bit boundary.
        shifted_codes = self._words[ids] >> (starts & 31)
        window_starts = np.arange(0, starts[-1] + 1, 32, dtype=np.uint64)
        windows = np.bitwise_or.reduceat(
            shifted_codes, np.searchsorted(starts, window_starts)
        )
        stream = np.zeros(len(windows) + 1, np.uint32)
        stream[:-1] = windows >> 32
        stream[1:] |= windows.astype(np.uint32)
        bits = stream.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8]
        return bits, starts[::block_tokens].astype(np.int64)

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each bit offset. Ids past the last bit are undefined.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padding = bytes(-len(bits) % 4 + 4 * (block_tokens + 2))
        stream = np.frombuffer(bits + padding, ">u4").astype(np.uint64)
        windows = stream[:-1] << 32 | stream[1:]
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((block_tokens, len(offsets)), np.int32)
        for step_ids in ids:
            lookahead = windows[offsets >> 5] << (offsets & 31).view(np.uint64)
            table_index = (lookahead >> (64 - self._width)).view(np.int64)
            step_ids[:] = self._id_table[table_index]
            offsets += self._length_table[table_index]
        return ids.T.ravel()
