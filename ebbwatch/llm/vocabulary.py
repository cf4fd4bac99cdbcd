"""A wrapper around a `tokenizers` byte-level BPE vocabulary, optimised for whole corpora."""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbwatch.errors import InputError
from ebbwatch.llm.blocks import (
    Texts,
    binary_array,
    lengths_to_offsets,
    prefilter_hashes,
    split_by_text_bytes,
)
from ebbwatch.llm.documents import cache_per_worker

DEFAULT_FILE = "byte_bpe_50k.json"

# About two million words. A full cache uses roughly 120 MB, including token ids and hash slots.
_MEMO_WORD_BYTES = 24 * 2**20
_SLOT_BITS = 23
_LIBRARY_CALL_BYTES = 2**12


def load_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Vocabulary"]:
    """Return a vocabulary getter for tasks. The file is read on the driver and sent to executors.

    `path` defaults to `DEFAULT_FILE` in the folder set by the `TOKENIZER_DIR` environment variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise InputError(
            f"{path} is not a byte-level BPE tokenizer that leaves text unchanged"
        )
    return cache_per_worker(spark, Vocabulary, tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenisation.

    Byte-level BPE never merges a letter or digit with following whitespace or punctuation, nor a
    visible character with following whitespace. Such a boundary is only reported where the
    characters on both sides can be classified with certainty.
    """
    data = texts.data
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (
        (data == ord(",")) | (data == ord(".")) | (data - np.uint8(ord("!")) < 6)
    )
    ends_alnum = ((data | 32) - np.uint8(ord("a")) < 26) | (
        data - np.uint8(ord("0")) < 10
    )
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    ends_alnum[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    ends_visible = data - np.uint8(ord("!")) < 94
    # U+00C0 to U+07FF contains no whitespace.
    ends_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible[:-1] & is_space[1:]) | (
        ends_alnum[:-1] & is_punctuation[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class _ByteStringPool:
    """Indexed byte strings in one buffer. Index 0 is empty, and unused capacity uses no memory."""

    def __init__(self, n_bytes: int, n_items: int):
        self._data = np.zeros(n_bytes, np.uint8)
        self._offsets = np.zeros(n_items + 2, np.int32)
        self.n_items = 1

    @property
    def room(self) -> int:
        return len(self._data) - int(self._offsets[self.n_items])

    def extend(self, items: pa.Array) -> None:
        added = Texts(items)
        end = self._offsets[self.n_items]
        self._data[end : end + len(added.data)] = added.data
        self._offsets[self.n_items : self.n_items + len(added) + 1] = (
            end + added.offsets
        )
        self.n_items += len(added)

    def take(self, indices: np.ndarray) -> pa.Array:
        return binary_array(self._data, self._offsets[: self.n_items + 1]).take(indices)


class _EncodingCache:
    """A direct-mapped cache of word encodings, backed by flat arrays and cleared when full.

    Each word hashes to one slot, and the cached word is compared in full to detect collisions.
    """

    def __init__(self, word_bytes: int):
        self._word_bytes = word_bytes
        self._reset(word_bytes)

    def _reset(self, n_bytes: int) -> None:
        self._words, self._encodings = _ByteStringPool(
            n_bytes, n_bytes
        ), _ByteStringPool(4 * n_bytes, n_bytes)
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        flat = Texts(words)
        if len(flat.data) > self._words.room:
            self._reset(max(self._word_bytes, len(flat.data)))
        slots = prefilter_hashes(flat.data, flat.offsets[:-1], flat.offsets[1:]) >> (
            64 - _SLOT_BITS
        )
        pool_idx = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(pool_idx), words))
        if len(misses):
            self._encodings.extend(encode(words.take(misses)))
            self._slots[slots[misses]] = pool_idx[misses] = (
                self._words.n_items + np.arange(len(misses))
            )
            self._words.extend(words.take(misses))
        return self._encodings.take(pool_idx)


class Vocabulary:
    """Encodes and decodes exactly like `tokenizers`, calling it only for uncached words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = {
            i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        added_texts = Texts(pa.array(list(added_tokens.values()), pa.string()))
        self._can_cut = len(find_word_boundaries(added_texts)) == len(
            added_texts.offsets
        )
        self.longest_added = int(np.diff(added_texts.offsets).max(initial=0))

        vocabulary = self._tokenizer.get_vocab()
        to_latin1 = _byte_alphabet()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            token_text = token if i in added_tokens else token.translate(to_latin1)
            bytes_by_id[i] = token_text.encode(
                "utf-8" if i in added_tokens else "latin-1"
            )
        self._spellings = pa.array(bytes_by_id, pa.binary())
        self._widths = np.array([len(token_bytes) for token_bytes in bytes_by_id])
        self.starts_mid_character = np.array(
            [b"\x80" <= s[:1] < b"\xc0" for s in bytes_by_id]
        )
        self._memo = _EncodingCache(_MEMO_WORD_BYTES)

    def __len__(self) -> int:
        return len(self._spellings)

    def encode(self, array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and per-text offsets."""
        texts = Texts(array)
        boundaries = (
            find_word_boundaries(texts) if self._can_cut else np.unique(texts.offsets)
        )
        words = binary_array(texts.data, boundaries).dictionary_encode()
        encoded = self._memo.look_up(words.dictionary, self._encode_words)
        packed = Texts(encoded.take(words.indices))
        return (
            packed.data.view(np.int32),
            packed.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word with `tokenizers`, packing its token ids into four bytes each."""
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunk_ranges = split_by_text_bytes(words, _LIBRARY_CALL_BYTES)
        # A batch size of one limits the library to the task's single core.
        ids = np.concatenate(
            [encode([word_strings[start:stop]])[0].ids for start, stop in chunk_ranges],
            dtype=np.int32,
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._widths[ids]), Texts(words).offsets
        )
        return binary_array(ids, 4 * token_offsets)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to raw bytes, skipping unknown ids."""
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self)))
        tokens = Texts(self._spellings.take(masked_ids))
        return binary_array(tokens.data, tokens.offsets[offsets])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence to text, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
        raw_texts = Texts(self.spell(ids, offsets))
        return pa.array(
            [str(text, "utf-8", "replace") for text in raw_texts], pa.string()
        )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points (U+0100 and up) to bytes. Visible Latin-1 needs no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(remapped_bytes)}
