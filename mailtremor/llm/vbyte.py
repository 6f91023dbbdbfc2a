"""Stream VByte: variable-length integer encoding with separate control and data streams.

Each value takes one to four bytes, least significant first. A control byte holds the lengths of four
values, two bits each (Lemire, Kurz and Rupp, "Stream VByte: faster byte-oriented integer
compression", 2018). Decoding is vectorized: a lookup table maps each control byte to a mask of
which of the sixteen bytes of its four values are stored.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(4 * count_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    extra_bytes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, padded.view(np.uint8).take(
        np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values from the control and data bytes."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[:count]
