"""Test byte-level BPE against tiktoken and token counts against SentencePiece."""

from __future__ import annotations

import time
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import token_counts
from tallyloom.llm.bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    BytePairCodec,
    parse_ranks,
)
from tallyloom.llm.queries import PIECE_MODEL_FILE, RANKS_FILE
from tallyloom.llm.token_counts import SlotVotes, TokenCounter, TwoTierLookup
from tallyloom.llm.vocabularies import vocabulary_path
from tallyloom.llm.workers import BoundedCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_from_texts,
    generate_text,
    table,
)
from tests.support import get_physical_plan

TEXTS = st.lists(st.text() | st.text(" \n\t▁'sa1éс.😀"), max_size=5)


def build_tiktoken_encoding(ranks: dict[str, int]) -> tiktoken.Encoding:
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[BacktrackingEncoder, tiktoken.Encoding]:
    ranks = parse_ranks(Path(vocabulary_path(RANKS_FILE)).read_bytes())
    return BacktrackingEncoder(ranks), build_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def lookup(spark) -> TwoTierLookup:
    path = vocabulary_path(PIECE_MODEL_FILE)
    docs = documents_from_texts(spark, [*EDGE_CASE_TEXTS, "s a 1 é sa a1 \n ▁a  a"] * 2)
    counter = TokenCounter(docs, path, slots=4096)
    return TwoTierLookup(counter.table, Path(path).read_bytes())


@given(texts=TEXTS.filter(len))
@settings(max_examples=300, deadline=None)
def test_encoding_matches_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_unicode_pre_tokenization_matches_tiktoken():
    # Any byte merges with a preceding "a", "1" or "!" here, except across a pre-token boundary.
    pairs = (prefix + chr(byte) for prefix in "a1!" for byte in range(256))
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *pairs])}
    characters = (
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    )
    text = "".join(f"a{c}\n1{c}\n" for c in characters)
    token_ids = BacktrackingEncoder(ranks).encode(pa.array([text]))
    assert token_ids.flatten().to_numpy().tolist() == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoder_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = Random(seed)
    multibyte_tokens = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    tokens = [*map(chr, range(256)), *rng.sample(multibyte_tokens, 25)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    token_ids = BacktrackingEncoder(ranks).encode(pa.array(texts)).to_pylist()
    assert token_ids == list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_long_pre_token_encodes_in_linear_time(encoders):
    def measure_encode_time(length: int) -> float:
        piece = "".join(Random(0).choices("aaaeht", k=length)).encode()
        start_time = time.process_time()
        encoders[0].encode_piece(piece)
        return time.process_time() - start_time

    assert measure_encode_time(400_000) < 50 * measure_encode_time(40_000)


def test_edge_case_texts_round_trip_without_shuffle(spark, encoders):
    codec = BytePairCodec(spark, Path(vocabulary_path(RANKS_FILE)).as_uri())
    texts = EDGE_CASE_TEXTS * 2
    encoded_df = documents_from_texts(spark, texts).withColumn(
        "ids", codec.encode("text")
    )
    decoded_df = encoded_df.withColumn("decoded", codec.decode("ids"))
    for doc_id, row in collect_by_id(decoded_df).items():
        assert row["ids"] == encoders[1].encode_ordinary(texts[doc_id] or "")
        assert row["decoded"] == (texts[doc_id] or "").encode()
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_unknown_ids_decode_to_replacement_character(spark, encoders):
    (valid_id,) = encoders[1].encode_ordinary("a")
    ids_df = table(
        spark,
        [(None,), ([],), ([valid_id, None, -1, 50_256, 10**9],)],
        "ids array<int>",
    )
    decoded_rows = ids_df.select(
        BytePairCodec(spark, vocabulary_path(RANKS_FILE)).decode("ids")
    ).collect()
    assert [row[0].decode() for row in decoded_rows] == ["", "", "a" + "\ufffd" * 4]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")


@given(texts=TEXTS.filter(len))
@settings(max_examples=500, deadline=None)
def test_token_counts_match_sentencepiece(lookup, processor, texts):
    assert lookup.count(pa.array(texts)).to_pylist() == list(
        map(len, processor.encode(texts))
    )


def test_frequent_pre_tokens_bypass_second_tier_cache(lookup):
    lookup._cache.clear()
    lookup.count(pa.array(["la the of unheard la"]))
    assert set(lookup._cache) == {b"unheard"}


@pytest.mark.parametrize("slots", [1, 1 << 16])
def test_counting_is_exact_and_shuffle_free_for_any_table_size(spark, processor, slots):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(30)),
    ]
    docs = documents_from_texts(spark, texts)
    counter = TokenCounter(docs, vocabulary_path(PIECE_MODEL_FILE), "text", slots)
    counts_df = docs.withColumn("n", counter.count("text"))
    for doc_id, row in collect_by_id(counts_df).items():
        assert row["n"] == len(processor.encode(texts[doc_id] or ""))
    assert "Exchange" not in get_physical_plan(counts_df)


def test_tree_merge_builds_lookup_table_from_all_partitions(
    spark, processor, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_MERGE", 2)
    text_expr = (
        "if(id % 5000 = 4999, repeat(concat('w', id, ' '), 3), 'filler') AS text"
    )
    docs = spark.range(0, 100_000, numPartitions=20).selectExpr(text_expr)
    counter = TokenCounter(docs, vocabulary_path(PIECE_MODEL_FILE))
    lookup = TwoTierLookup(counter.table, processor.serialized_model_proto())
    lookup.count(pa.array([f"w{i}" for i in range(4999, 100_000, 5000)]))
    assert not lookup._cache


def test_counter_built_from_empty_dataframe_counts_unseen_text(spark, processor):
    docs = documents_from_texts(spark, [generate_text(1, 50)])
    counter = TokenCounter(docs.limit(0), vocabulary_path(PIECE_MODEL_FILE))
    assert docs.select(counter.count("text")).first()[0] == len(
        processor.encode(generate_text(1, 50))
    )


def test_majority_key_evicts_earlier_key_from_slot():
    votes = SlotVotes(slots=1)
    for batch in [[5] * 10, *([100 + i, 7, 7, 7][:: (-1) ** i] for i in range(20))]:
        votes.add(np.array(batch, np.uint64), np.ones(len(batch), np.uint64))
    low_bits, _, _ = SlotVotes.unpacked(votes.summary()["summary"][0])
    assert low_bits.tolist() == [7]


def test_cache_does_not_exceed_capacity():
    cache = BoundedCache(len, entries=10)
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 10
