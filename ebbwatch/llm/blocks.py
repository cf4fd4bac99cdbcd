"""Flat NumPy and Arrow views of small text batches, for vectorised processing within tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Intermediate arrays use up to 50x the block size and are fastest when they fit in the CPU cache.
BLOCK_BYTES = 2**18


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges weighing at most `limit`, excluding each one's last item."""
    offsets = np.cumsum(weights) - weights
    return pairwise(
        [*np.flatnonzero(group_start_mask(offsets // limit)).tolist(), len(weights)]
    )


def split_by_text_bytes(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `limit` bytes each, without splitting any text."""
    return split_by_weight(np.diff(Texts(texts).offsets), limit)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about `limit` bytes of `text`."""
    for batch in batches:
        for start, stop in split_by_text_bytes(batch["text"], limit):
            yield batch[start:stop]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` so that no group spans multiple batches.

    Groups are buffered in memory, so the caller must bound their size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            np.flatnonzero(group_start_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of `width` items that fits in one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def factorize_windows(items: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the windows of `width` items at `starts` as zero-based integer codes."""
    windows = np.ascontiguousarray(sliding_window_view(items, width)[starts])
    dtype = pa.binary(width * items.itemsize)
    array = pa.Array.from_buffers(
        dtype, len(starts), [None, pa.py_buffer(windows.ravel())]
    )
    return array.dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def prefilter_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each non-empty range's length and first and last eight bytes, for use as a prefilter."""
    windows = uint64_windows(data)
    lengths = (ends - starts).astype(np.uint64)
    shift = 64 - 8 * np.minimum(lengths, 8)
    head = windows[starts] << shift
    tail = windows[np.maximum(starts, ends - 8)] << shift
    return mix64(mix64(head + lengths) + tail)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract possibly overlapping byte ranges of `data` into an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. All spans must be sorted by start."""
    is_new_span = group_start_mask(group_ids)
    is_new_span[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_new_span)
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


class Texts:
    """String or binary values as a contiguous byte buffer. Nulls are treated as empty."""

    def __init__(self, array: pa.Array):
        array = array.cast(pa.binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets.astype(np.int64) - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[memoryview]:
        view = memoryview(self.data)
        return (view[start:end] for start, end in pairwise(self.offsets.tolist()))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def lower_ascii(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(binary_array(self.data + is_upper * np.uint8(32), self.offsets))


class Words:
    """Words in a batch of texts, split on ASCII whitespace (space and U+0009 to U+000D).

    `starts` and `ends` are byte offsets, and `offsets` gives each text's range of word indices.
    Pass `word_mask` to override which bytes count as part of a word.
    """

    def __init__(self, texts: Texts, word_mask: np.ndarray | None = None):
        if word_mask is None:
            word_mask = (texts.data != ord(" ")) & (texts.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        self.texts, self.inside = texts, word_mask
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        return binary_array(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer codes."""
        return self.array().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        return prefilter_hashes(self.texts.data, self.starts, self.ends)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and their offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data = np.full(offsets[-1], ord(" "), np.uint8)
        word_mask = np.ones(len(data), bool)
        word_mask[offsets[1:] - 1] = False
        data[word_mask] = self.texts.data[self.inside]
        return data, offsets
