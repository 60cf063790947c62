"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored separately in control bytes.

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four values in two bits
each, starting from the least significant bits (Lemire, Kurz and Rupp, "Stream VByte", 2018). Because lengths are not
interleaved with the data, one table lookup per control byte locates all of its data bytes.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 4

# Lookup table from control byte to a mask of which of its four values' 16 bytes are stored.
_BYTE_MASKS = np.array(
    [
        [
            byte <= (control >> 2 * slot) & 3
            for slot in range(GROUP_SIZE)
            for byte in range(4)
        ]
        for control in range(256)
    ]
)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the input to a multiple of four values."""
    padded = np.zeros(len(values) + -len(values) % GROUP_SIZE, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(
        length_codes[slot::GROUP_SIZE] << 2 * slot for slot in range(GROUP_SIZE)
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)
        .compress(_BYTE_MASKS.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode(control: bytes, data: bytes) -> np.ndarray:
    """Decode the values, including any zero padding added by ``encode``."""
    byte_offsets = np.flatnonzero(
        _BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    )
    if len(byte_offsets) != len(data):
        raise ValueError(
            f"the control bytes describe {len(byte_offsets)} data bytes, but there are {len(data)}"
        )
    values = np.zeros(GROUP_SIZE * len(control), "<u4")
    values.view(np.uint8)[byte_offsets] = np.frombuffer(data, np.uint8)
    return values


def data_lengths(control: bytes) -> np.ndarray:
    """Return the number of data bytes for each control byte."""
    return _BYTE_MASKS.sum(axis=1)[np.frombuffer(control, np.uint8)]
