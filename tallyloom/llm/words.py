"""Vectorized whitespace tokenization of text batches into flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyloom.llm.workers import as_list

# The odd number nearest to 2**64 divided by the golden ratio; it spaces counters evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed consecutively.

    ``letters`` holds the concatenated bytes, and word i is ``letters[borders[i]:borders[i + 1]]``.
    It starts at byte offset ``starts[i]`` in text ``owners[i]``. Text t contains the words from
    ``firsts[t]`` up to, but excluding, ``firsts[t + 1]``.
    """

    letters: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        buffers = [None, pa.py_buffer(self.borders), pa.py_buffer(self.letters)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        encoded = words.dictionary_encode()
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(encoded.dictionary)), np.uint64
        )
        return digests[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split non-null ``texts`` into words on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.append(True, ~in_word)
    is_boundary[offsets] = True
    is_word_start = in_word & is_boundary[:-1]

    word_bytes = data[in_word]
    starts = np.flatnonzero(is_word_start)
    first_word_idx = np.searchsorted(starts, offsets)
    text_idx = group_indices(np.diff(first_word_idx))
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return Words(
        word_bytes, word_offsets, starts - offsets[text_idx], text_idx, first_word_idx
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null ``texts`` and the offsets delimiting them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, for consecutive groups of the given ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_group(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index in its group, for consecutive groups of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
