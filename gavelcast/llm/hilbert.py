"""Vectorised Hilbert curve encoding (Skilling, 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``. Keys must fit in 63 bits."""
    if points.shape[1] * bits > 63:
        raise ValueError(
            f"{points.shape[1]} coordinates of {bits} bits do not fit in a key"
        )
    axes = np.array(points.T, np.min_scalar_type(2**bits - 1), order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            # Within the cell selected at this level, either reflect the curve or swap two axes.
            reflect_mask = ((axis >> level) & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1).astype(np.int64)
    # The interleaved bits are the Gray code of the index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
