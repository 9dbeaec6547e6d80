"""Golomb coding of sorted integers, with a power of two as the divisor (Rice coding).

The format is a one-byte header with the remainder bit width, the remainders of the deltas, and then
their quotients in unary. Storing the two sections separately allows vectorized coding.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers in about log2(mean delta) + 1.5 bits each."""
    if not len(values):
        return bytes(1)
    deltas = np.diff(values, prepend=0)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(width)) & 1
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, bool)
    quotients[stop_positions] = True
    return (
        bytes([width])
        + np.packbits(np.append(remainders.astype(bool), quotients)).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the `count` integers stored in `code`."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code[1:], np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
