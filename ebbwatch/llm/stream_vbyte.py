"""Stream VByte encoding of 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. Lengths are stored separately from the
data, using two bits per integer and four integers per control byte, lowest bits first. Decoding is
branchless: a lookup table maps each control byte to a mask of which of the sixteen output bytes are
filled from the data stream.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    extra_bytes = sum((groups >= 256**n).view(np.uint8) for n in (1, 2, 3))
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, np.compress(
        _BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first `count` integers."""
    groups = np.zeros((len(control), 16), np.uint8)
    groups[_BYTE_MASKS[control]] = data
    return groups.view("<u4").ravel()[:count]
