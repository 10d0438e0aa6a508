"""Exact token counts for a SentencePiece BPE model, using lookups to avoid most encoding.

No piece in such a model spans a word and the following space, so a text's token count is the sum
over its pre-tokens (words with their leading spaces). Their token counts are looked up map-side in
two tiers: a broadcast hash table of frequent pre-tokens, probed for a whole batch at once, and a
per-worker cache that encodes on a miss.

A majority vote over all texts selects the pre-token for each table slot. Each task emits one vote
summary with at most one entry per slot, and the summaries are merged by tree aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from tallyloom.functions.columns import ColumnOrName
from tallyloom.llm.frames import sanitize_text
from tallyloom.llm.vocabularies import read_vocabulary
from tallyloom.llm.words import GOLDEN_GAMMA, mix64, text_bytes
from tallyloom.llm.workers import BoundedCache, WorkerSingleton, sliced_udf, iter_slices
from tallyloom.operators.custom import Batches
from tallyloom.session import get_parallelism

TABLE_SLOTS = 1 << 19

# A summary has up to 24 bytes per slot, so with the default table a merge reads about 100 MB.
_SUMMARIES_PER_MERGE = 8
_SPACE_MARKER = "▁"
# A key packs up to 15 bytes and the length into two 64-bit words, so a hit is never a collision.
_KEY_BYTES = 15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenCounter:
    """Counts tokens according to the SentencePiece model at ``model_path``.

    The lookup table has ``slots`` entries of 17 bytes and is built in one pass over ``docs``. It
    affects only performance, never the counts, so a counter can be reused on other texts and is
    correct even when built from an empty DataFrame.
    """

    def __init__(
        self,
        docs: DataFrame,
        model_path: str,
        text_col: str = "text",
        slots: int = TABLE_SLOTS,
    ) -> None:
        spark = docs.sparkSession
        model = read_vocabulary(spark, model_path)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        _require_additive(processor)
        low, high, _ = _find_frequent_keys(
            docs.select(sanitize_text(text_col).alias("text")), slots
        )
        self.table = TokenLengthTable.of(low, high, processor, slots)
        self._lookup = WorkerSingleton(spark, TwoTierLookup, self.table, model)

    def count(self, text_col: ColumnOrName) -> Column:
        """Return each text's token count, excluding BOS and EOS tokens; 0 for null or empty text.

        Rows are counted independently, so there is no shuffle and duplicate rows get equal counts.
        """
        lookup = self._lookup
        return sliced_udf(lambda texts: lookup.get().count(texts), "bigint")(
            sanitize_text(text_col)
        )


@dataclass(frozen=True)
class TokenLengthTable:
    """A direct-mapped hash table: each slot stores the token count of at most one pre-token."""

    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        processor: sentencepiece.SentencePieceProcessor,
        slots: int,
    ) -> TokenLengthTable:
        """Build the table from the low and high halves of keys, which must map to distinct slots."""
        slot_indices = _slot_index(low, high, slots)
        keys = np.column_stack([low, high]).astype("<u8").view(np.uint8)
        table = cls(
            *(np.zeros(slots, dtype) for dtype in (np.uint64, np.uint64, np.uint8))
        )
        table.low[slot_indices], table.high[slot_indices] = low, high
        table.lengths[slot_indices] = [
            len(processor.encode(key[: key[-1]].tobytes())) for key in keys
        ]
        return table

    def find(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count stored in each key's slot, and the indices of lookup misses."""
        slot_indices = _slot_index(low, high, len(self.lengths))
        misses = np.flatnonzero(
            (self.low[slot_indices] != low) | (self.high[slot_indices] != high)
        )
        return self.lengths[slot_indices].astype(np.int64), misses


class SlotVotes:
    """A Boyer-Moore-style majority vote per table slot, using memory independent of input size.

    An occurrence of a slot's candidate key increments its counter, and any other key decrements it.
    When the counter goes negative, one of those other keys becomes the candidate.
    """

    def __init__(self, slots: int) -> None:
        self._low, self._high = np.zeros((2, slots), np.uint64)
        self._leads = np.zeros(slots, np.int64)

    def add(
        self, low: np.ndarray, high: np.ndarray, counts: np.ndarray | int = 1
    ) -> None:
        """Add occurrence ``counts`` for the given keys, which may contain duplicates."""
        slot_indices = _slot_index(low, high, len(self._leads))
        is_candidate = (self._low[slot_indices] == low) & (
            self._high[slot_indices] == high
        )
        np.add.at(self._leads, slot_indices, np.where(is_candidate, counts, -counts))
        replacements = np.flatnonzero(~is_candidate & (self._leads[slot_indices] < 0))
        evicted_slots, first_indices = np.unique(
            slot_indices[replacements], return_index=True
        )
        self._low[evicted_slots], self._high[evicted_slots] = (
            low[replacements[first_indices]],
            high[replacements[first_indices]],
        )
        self._leads[evicted_slots] *= -1

    def summary(self) -> pa.RecordBatch:
        """Serialize the keys whose counter exceeds 1, with their counters, into a single row."""
        entries = np.column_stack([self._low, self._high, self._leads.view(np.uint64)])
        return pa.record_batch(
            {"summary": [entries[self._leads > 1].astype("<u8").tobytes()]}
        )

    @staticmethod
    def unpacked(summary: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deserialize a summary into the keys and counts that ``add`` expects."""
        low, high, counts = np.frombuffer(summary.as_py(), "<u8").reshape(-1, 3).T
        return low, high, counts.astype(np.int64)


class TwoTierLookup:
    """Counts tokens within a task using the lookup table, falling back to a cache on misses."""

    def __init__(self, table: TokenLengthTable, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._table = table
        self._cache = BoundedCache(lambda pre_token: len(processor.encode(pre_token)))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        data, starts, ends, first_indices = _pre_tokens(texts)
        lengths, misses = self._table.find(*_pack_keys(data, starts, ends))
        raw, cache = data.tobytes(), self._cache
        spans = zip(starts[misses].tolist(), ends[misses].tolist())
        lengths[misses] = [cache[raw[start:end]] for start, end in spans]
        return pa.array(np.add.reduceat(lengths, first_indices))


def _require_additive(processor: sentencepiece.SentencePieceProcessor) -> None:
    """Raise ``ValueError`` unless a text's token count is the sum over its pre-tokens."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError("the model has pieces that reach over the end of a word")
    probe = "a  ﬁ\u00a0\t\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "the model must put a space before a text and otherwise leave it as it is"
        )


def _find_frequent_keys(
    texts: DataFrame, slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys selected by per-slot majority vote over all ``texts``, and their counters."""

    def summarize_partition(batches: Batches) -> Batches:
        votes = SlotVotes(slots)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                data, starts, ends, _ = _pre_tokens(batch["text"][row_slice])
                fits_in_key = ends - starts <= _KEY_BYTES
                votes.add(*_pack_keys(data, starts[fits_in_key], ends[fits_in_key]))
        yield votes.summary()

    def merge_summaries(batches: Batches) -> Batches:
        votes = SlotVotes(slots)
        for batch in batches:
            for summary in batch["summary"]:
                votes.add(*SlotVotes.unpacked(summary))
        yield votes.summary()

    num_partitions = get_parallelism(texts.sparkSession)
    summaries_df = texts.coalesce(num_partitions).mapInArrow(
        summarize_partition, "summary binary"
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(num_partitions).mapInArrow(
            merge_summaries, "summary binary"
        )
    # An input with no partitions produces no summaries; the final merge then yields an empty one.
    (merged_batch,) = merge_summaries(summaries_df.toArrow().to_batches())
    return SlotVotes.unpacked(merged_batch["summary"][0])


def _pre_tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the text bytes, pre-token start and end offsets, and each text's first pre-token index.

    Texts are split at the first space after each word. That space is dropped, because the model
    prepends one to every input it encodes. A trailing space stays attached to the last word.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    prev_bytes = data[spaces - 1]
    marker = _SPACE_MARKER.encode()
    follows_marker = (prev_bytes == marker[-1]) & (
        data[np.maximum(spaces - 2, 0)] == marker[-2]
    )
    splits = spaces[
        (prev_bytes != ord(" "))
        & ~follows_marker
        & ~is_boundary[spaces]
        & ~is_boundary[spaces + 1]
    ]

    splits_before = np.searchsorted(splits, offsets)
    starts = np.insert(splits + 1, splits_before[:-1], offsets[:-1])
    ends = np.insert(splits, splits_before[1:], offsets[1:])
    return data, starts, ends, splits_before[:-1] + np.arange(len(texts))


def _pack_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit words. Oversized pre-tokens get a key that always misses."""
    padded = np.append(data, np.zeros(_KEY_BYTES + 1, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    size = np.minimum(ends - starts, _KEY_BYTES + 1)
    low = uint64_view[starts] & _BYTE_MASKS[np.minimum(size, 8)]
    high = uint64_view[starts + 8] & _BYTE_MASKS[np.clip(size - 8, 0, 7)]
    return low, high | size.astype(np.uint64) << np.uint64(56)


def _slot_index(low: np.ndarray, high: np.ndarray, slots: int) -> np.ndarray:
    hashes = mix64(low + high * GOLDEN_GAMMA) >> np.uint64(32)
    return (hashes * np.uint64(slots) >> np.uint64(32)).view(np.int64)
