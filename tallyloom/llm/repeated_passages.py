"""Passage-level deduplication of a corpus using content-defined chunking.

A rolling gear hash covers the last 16 bytes of word content. A chunk boundary follows each word
whose hash is the minimum of some 12-word window, so chunks have about 6 words and at most 12.
Boundaries depend only on nearby words, so a passage is chunked the same way regardless of its
position or of insertions before it. A chunk is a duplicate if its digest occurs earlier in the same
text or in a text with a smaller key. Long runs of duplicates are removed, and the first occurrence
of every chunk is kept.

Digests are 64-bit. A random hash collision can extend a run by one chunk, but cannot create one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.frames import sanitize_text, unique_column_name, with_struct_fields
from tallyloom.llm.words import (
    GOLDEN_GAMMA,
    Words,
    group_indices,
    positions_in_group,
    mix64,
    split_words,
)
from tallyloom.llm.workers import as_list, sliced_udf, iter_slices
from tallyloom.operators.custom import Batches

MAX_CHUNK_WORDS = 12
MIN_RUN_WORDS = 24

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)
# Each byte shifts the 32-bit hash by two bits, so a byte is shifted out after 16 more bytes.
_GEAR_SHIFT = 2
_GEAR_BYTES = 16


@dataclass(frozen=True)
class Chunks:
    """Chunks of a text batch. Chunk i spans ``lengths[i]`` of ``words`` from index ``firsts[i]``."""

    words: Words
    firsts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    digests: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    max_chunk_words: int = MAX_CHUNK_WORDS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove runs of duplicate chunks spanning at least ``min_words`` words from ``text_col``.

    Adds ``n_chunks``, ``removed_words`` and ``removed_spans``, a list of (start, end) code point
    offsets into the original text. Words must match exactly; whitespace between them is ignored.
    A partial chunk at each end of a passage, and the words in its first 16 bytes, may be chunked
    differently and retained. The defaults therefore detect any passage of 50 typical words.

    Null and empty texts are unchanged. Rows with the same key are not deduplicated against each
    other. A row with a null key is deduplicated only within its own text.
    """
    duplicates_col = unique_column_name(docs, "_repeats")
    keyed_df = docs.select(
        F.col(key_col).alias("id"), sanitize_text(text_col).alias("text")
    ).dropna(subset="id")
    duplicates_df = _find_duplicate_digests(keyed_df, max_chunk_words).select(
        F.struct("*").alias(duplicates_col)
    )

    def deduplicate(texts: pa.Array, seen_digests: pa.Array) -> list[tuple]:
        return _remove_repeated_runs(
            texts, split_into_chunks(texts, max_chunk_words), seen_digests, min_words
        )

    deduped_col = unique_column_name(docs, "_shortened")
    result_schema = (
        "n_chunks bigint, removed_words bigint, removed_spans array<struct<start: int, end: int>>, "
        f"{deduped_col} string"
    )
    joined_df = docs.join(
        duplicates_df, F.col(key_col) == F.col(duplicates_col)["id"], "left"
    )
    return (
        with_struct_fields(
            joined_df,
            sliced_udf(deduplicate, result_schema)(
                sanitize_text(text_col), F.col(duplicates_col)["digests"]
            ),
        )
        .withColumn(text_col, F.coalesce(deduped_col, text_col))
        .drop(duplicates_col, deduped_col)
    )


def split_into_chunks(texts: pa.Array, max_words: int = MAX_CHUNK_WORDS) -> Chunks:
    """Split non-null ``texts`` into chunks. Each text is chunked independently of the others."""
    words = split_words(texts)
    is_chunk_start = np.append(
        True, _is_window_minimum(_gear_hashes(words), words.owners, max_words)
    )
    is_chunk_start[words.firsts] = True
    chunk_starts = np.flatnonzero(is_chunk_start[:-1])
    lengths = np.diff(chunk_starts, append=len(words.owners))
    positional_hashes = mix64(
        words.hashes() + positions_in_group(lengths).astype(np.uint64) * GOLDEN_GAMMA
    )
    return Chunks(
        words,
        chunk_starts,
        lengths,
        words.owners[chunk_starts],
        np.add.reduceat(positional_hashes, chunk_starts),
    )


def _gear_hashes(words: Words) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 2) + GEAR[byte]`` at the end of each word."""
    hashes = np.append(np.uint32(0), _GEAR_TABLE[words.letters])
    # The recurrence is linear, so each pass doubles the number of bytes a hash covers.
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << np.uint32(_GEAR_SHIFT * width)
    # Linearity also allows subtracting the contribution carried over from the previous text.
    ends = words.borders[1:]
    text_starts = words.borders[words.firsts[words.owners]]
    shifts = _GEAR_SHIFT * np.minimum(ends - text_starts, _GEAR_BYTES)
    return hashes[ends] - (hashes[text_starts].astype(np.int64) << shifts).astype(
        np.uint32
    )


def _is_window_minimum(
    hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each hash that is the minimum of some ``window_size`` consecutive hashes in its text."""

    def sliding_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        num_windows = len(values) - window_size + 1
        return reduce(
            ufunc, (values[start : start + num_windows] for start in range(window_size))
        )

    # Pad each text with zeros, so any window that crosses a text boundary has a minimum of zero.
    positions = np.arange(len(hashes)) + text_indices
    padded = np.zeros(positions.max(initial=0) + 2 * window_size - 1, np.uint32)
    padded[positions + window_size - 1] = hashes
    return (
        sliding_reduce(np.maximum, sliding_reduce(np.minimum, padded))[positions]
        == hashes
    )


def _find_duplicate_digests(docs: DataFrame, max_chunk_words: int) -> DataFrame:
    """Return, for each id, the chunk ``digests`` that also occur under a smaller id.

    To avoid skew, each batch is deduplicated locally and only its smallest id per digest is
    compared globally. Even a chunk found in a third of all texts sends just one row per batch to
    that digest's task; the remaining rows are spread across partitions.
    """

    def extract_digests(batches: Batches) -> Batches:
        return (
            _deduplicate_batch_digests(batch, max_chunk_words)
            for batch in batches
            if batch.num_rows
        )

    schema = docs.select("id").schema.toDDL() + ", digest bigint, is_beaten boolean"
    digest_window = Window.partitionBy("digest", "beaten_id")
    return (
        docs.mapInArrow(extract_digests, schema)
        .select(
            "id", "digest", F.when(F.col("is_beaten"), F.col("id")).alias("beaten_id")
        )
        .withColumn("first_id", F.min("id").over(digest_window))
        .filter(F.col("beaten_id").isNotNull() | (F.col("id") > F.col("first_id")))
        .groupBy("id")
        .agg(F.collect_set("digest").alias("digests"))
    )


def _deduplicate_batch_digests(
    batch: pa.RecordBatch, max_chunk_words: int
) -> pa.RecordBatch:
    """Return distinct (id, digest) pairs, flagged if a smaller id in the batch has that digest."""
    row_indices, digests = [], []
    for row_slice in iter_slices(batch["text"]):
        chunks = split_into_chunks(batch["text"][row_slice], max_chunk_words)
        row_indices.append(row_slice.start + chunks.owners)
        digests.append(chunks.digests.view(np.int64))
    row_indices = np.concatenate(row_indices)
    digests = np.concatenate(digests)
    ranks = pc.rank(batch["id"], tiebreaker="dense").to_numpy()[row_indices]
    order = np.lexsort((ranks, digests))
    row_indices = row_indices[order]
    digests = digests[order]
    ranks = ranks[order]

    is_duplicate = _equals_previous(digests)
    is_new_pair = ~(is_duplicate & _equals_previous(ranks))
    columns = [
        batch["id"].take(row_indices[is_new_pair]),
        digests[is_new_pair],
        is_duplicate[is_new_pair],
    ]
    return pa.record_batch(columns, names=["id", "digest", "is_beaten"])


def _remove_repeated_runs(
    texts: pa.Array, chunks: Chunks, seen_digests: pa.Array, min_words: int
) -> list[tuple]:
    """Return (chunk count, removed word count, spans, new text or None if unchanged) per text."""
    seen_text_indices = group_indices(
        pc.list_value_length(seen_digests).fill_null(0).to_numpy()
    )
    seen_keys = (
        seen_digests.flatten().to_numpy().view(np.uint64)
        + seen_text_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    keys = chunks.digests + chunks.owners.astype(np.uint64) * GOLDEN_GAMMA
    is_duplicate = np.ones(len(seen_keys) + len(keys), bool)
    is_duplicate[np.unique(np.append(seen_keys, keys), return_index=True)[1]] = False
    is_duplicate = is_duplicate[len(seen_keys) :]

    run_starts = np.flatnonzero(
        ~(_equals_previous(is_duplicate) & _equals_previous(chunks.owners))
    )
    run_lengths = np.add.reduceat(chunks.lengths, run_starts)
    should_remove = is_duplicate[run_starts] & (run_lengths >= min_words)
    words = chunks.words
    spans_by_text = [[] for _ in range(len(texts))]
    for first_word, word_count in zip(
        chunks.firsts[run_starts[should_remove]].tolist(),
        run_lengths[should_remove].tolist(),
    ):
        text_index = words.owners[first_word]
        next_word = first_word + word_count
        end = (
            words.starts[next_word]
            if next_word < words.firsts[text_index + 1]
            else None
        )
        spans_by_text[text_index].append((words.starts[first_word], end, word_count))

    chunk_counts = np.bincount(chunks.owners, minlength=len(texts)).tolist()
    raw_texts = as_list(texts.cast(pa.large_binary()))
    return [
        (n, *_remove_spans(raw, spans))
        for n, raw, spans in zip(chunk_counts, raw_texts, spans_by_text)
    ]


def _remove_spans(
    raw: bytes, byte_spans: list[tuple]
) -> tuple[int, list[tuple[int, int]], str | None]:
    """Remove (start byte, end byte or None, word count) spans, including trailing whitespace."""
    segments = []
    char_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end, _ in byte_spans:
        segments.append(raw[byte_offset:start].decode())
        char_start = char_offset + len(segments[-1])
        char_offset = char_start + len(raw[start:end].decode())
        char_spans.append((char_start, char_offset))
        byte_offset = len(raw) if end is None else end
    remaining_text = (
        "".join(segments) + raw[byte_offset:].decode() if byte_spans else None
    )
    return sum(count for *_, count in byte_spans), char_spans, remaining_text


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])[: len(values)]
