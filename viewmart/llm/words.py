"""Vectorized extraction of words and word n-grams from a batch of texts, as byte offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viewmart.llm.arrays import lengths_to_offsets

# Word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_OFFSET_MASK = np.uint64(0xFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, next_values: np.ndarray) -> None:
    """Update each sequence hash in place with its next element. Finalize with :func:`mix`."""
    hashes *= _GOLDEN_GAMMA
    hashes += next_values


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, truncated at the end of the array."""
    ngrams = hashes.copy()
    for offset in range(1, min(size, len(hashes))):
        combine(ngrams[:-offset], hashes[offset:])
    return mix(ngrams)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of the ``width`` hashes starting at each position. Ties go to the first."""
    if not 1 <= width <= _OFFSET_MASK:
        raise ValueError(f"a window holds 1 to {_OFFSET_MASK} hashes")
    # Replace the low bits with the window offset, so a single minimum yields both the hash and its position.
    high_bits = hashes & ~_OFFSET_MASK
    window_min = high_bits.copy()
    for offset in range(1, min(width, len(hashes))):
        np.minimum(
            window_min[:-offset],
            high_bits[offset:] | np.uint64(offset),
            out=window_min[:-offset],
        )
    return (window_min & _OFFSET_MASK).astype(np.int64) + np.arange(len(hashes))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words ``bounds[t]:bounds[t + 1]``, starts at
    ``text_starts[t]`` in ``data`` and is followed by a space. Null texts have no words. ``lower`` only lowercases A-Z.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        contents = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad the buffer so an 8-byte read from any word start stays in bounds.
        data = b" ".join([b"", *contents.to_pylist(), b" " * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            lengths_to_offsets(pc.binary_length(contents).to_numpy() + 1) + 1
        )
        self._separators = separators

        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:] - size, self.counts) >= np.arange(len(self))
        )

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            self.data.translate(None, self._separators),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks, vectorized across all words."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _MIX_MULTIPLIER_1
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes
