"""Test content-defined chunking and passage deduplication against pure-Python references."""

from __future__ import annotations

import re
from itertools import accumulate, groupby, pairwise

import pyarrow as pa

from tallyloom.llm import repeated_passages
from tallyloom.llm.frames import WORD_PATTERN
from tallyloom.llm.repeated_passages import split_into_chunks, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    collect_by_id,
    documents_from_rows,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_multiset, settings

GEAR_TABLE = repeated_passages._GEAR_TABLE.tolist()


def reference_chunks(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(WORD_PATTERN, text or "")
    rolling_hash = 0
    hashes = []
    for word in words:
        for byte in word.encode():
            rolling_hash = ((rolling_hash << 2) + GEAR_TABLE[byte]) % 2**32
        hashes.append(rolling_hash)
    boundaries = {0, len(words)}
    for start in range(len(words) - 11):
        min_hash = min(hashes[start : start + 12])
        boundaries |= {i + 1 for i in range(start, start + 12) if hashes[i] == min_hash}
    return [tuple(words[start:end]) for start, end in pairwise(sorted(boundaries))]


def reference_remaining_words(texts: list[str | None]) -> list[list[str]]:
    seen = set()

    def is_duplicate(chunk: tuple) -> bool:
        already_seen = chunk in seen
        seen.add(chunk)
        return already_seen

    remaining = []
    for text in texts:
        runs = groupby(reference_chunks(text), key=is_duplicate)
        word_runs = (
            (repeated, [word for chunk in run for word in chunk])
            for repeated, run in runs
        )
        remaining.append(
            [
                w
                for repeated, run in word_runs
                if not repeated or len(run) < 24
                for w in run
            ]
        )
    return remaining


def test_batched_chunking_matches_per_text_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(seed, seed) for seed in range(60)
    ]
    chunks = split_into_chunks(pa.array(texts))
    expected = [
        (text_index, chunk)
        for text_index, text in enumerate(texts)
        for chunk in reference_chunks(text)
    ]
    assert list(zip(chunks.owners, chunks.lengths)) == [
        (i, len(chunk)) for i, chunk in expected
    ]
    contents = [chunk for _, chunk in expected]
    assert (
        len(set(zip(chunks.digests, contents)))
        == len(set(contents))
        == len(set(chunks.digests))
    )
    assert chunks.lengths.max() <= 12
    assert len(split_into_chunks(pa.array(["", " "])).digests) == 0


def test_insertion_changes_only_nearby_chunks():
    head = generate_text(1, 500)
    tail = generate_text(2, 500)
    chunks = split_into_chunks(
        pa.array([f"{head} {tail}", f"new start {head} put in {tail}"])
    )
    before, after = (
        set(chunks.digests[chunks.owners == text_index]) for text_index in (0, 1)
    )
    assert len(before) > 120 and len(before - after) <= 8


def test_passage_deduplication_matches_reference(spark):
    passages = [generate_text(1000 + seed, 50) for seed in range(100)]
    texts = [
        f"{generate_text(n, n % 40)} {passages[n % 100]}\n{generate_text(-n - 2, n % 30)}"
        for n in range(300)
    ]
    clean_texts = [
        f"{generate_text(2000 + seed, 80)} a short line that many texts share"
        for seed in range(50)
    ]
    skewed_texts = [
        f"{generate_text(3000 + seed, 20)} {passages[0]}" for seed in range(200)
    ]
    texts += [*clean_texts, *skewed_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        rows_by_id = collect_by_id(
            remove_repeated_passages(documents_from_texts(spark, texts).repartition(5))
        )

    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_remaining_words(texts))
    ):
        row = rows_by_id[doc_id]
        assert re.findall(WORD_PATTERN, row["text"] or "") == expected
        assert row["removed_words"] == len(re.findall(WORD_PATTERN, text or "")) - len(
            expected
        )
        assert row["n_chunks"] == len(reference_chunks(text))
        offsets = [
            0,
            *(offset for span in row["removed_spans"] for offset in span.values()),
            None,
        ]
        retained_spans = zip(offsets[::2], offsets[1::2])
        assert row["text"] == (
            text and "".join(text[start:end] for start, end in retained_spans)
        )
    original_range, duplicate_range, clean_range = pairwise(
        accumulate([0, 100, 200, 50])
    )
    assert all(
        rows_by_id[doc_id]["removed_words"] >= 24 for doc_id in range(*duplicate_range)
    )
    assert not any(
        rows_by_id[doc_id]["removed_words"]
        for doc_id in [*range(*original_range), *range(*clean_range)]
    )


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    text = generate_text(0, 60)
    docs = with_conflicting_columns(
        documents_from_rows(spark, [(1, text), (1, text), (None, text), (2, text)])
    )
    result = remove_repeated_passages(docs)
    assert collect_multiset(result.select("doc_id", "text")) == to_multiset(
        [(1, text), (1, text), (None, text), (2, "")]
    )
    assert_preserves_conflicting_columns(result)
