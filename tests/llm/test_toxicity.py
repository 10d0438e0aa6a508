"""Test fuzzy term matching, context-aware toxicity scoring and accuracy on held-out labels.

The insults and their misspellings are synthetic test data.
"""

from __future__ import annotations

import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.queries import toxicity_model, toxicity_scores
from tallyloom.llm.term_matcher import TermMatcher
from tallyloom.llm.toxicity import (
    ToxicityScorer,
    ToxicityModel,
    drop_toxic,
    with_toxicity,
)
from tallyloom.llm.toxicity_training import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    collect_by_id,
    documents_from_rows,
    documents_from_texts,
    generate_text,
    write_dataframes,
    read_column_by_id,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def score(text: str, model: ToxicityModel = ToxicityModel()) -> float:
    return ToxicityScorer(model).scores([text])[0]["toxicity"].as_py()


@given(
    allowed=st.dictionaries(
        st.text("abc", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    words=st.lists(st.text("abcd", max_size=8), max_size=10),
)
@settings(max_examples=300, deadline=None)
def test_matcher_finds_exactly_the_terms_within_allowed_edit_distance(allowed, words):
    matcher = TermMatcher(allowed)
    for word in words:
        distances = ((term, edit_distance(word, term)) for term in sorted(allowed))
        assert matcher.matches(word) == [
            (term, n) for term, n in distances if n <= allowed[term]
        ]


def test_stem_matches_any_suffix():
    matcher = TermMatcher({"grum-": 0, "grumpy": 1})
    assert matcher.matches("grum") == matcher.matches("grumbling") == [("grum-", 0)]
    assert matcher.matches("grumpi") == [("grum-", 0), ("grumpy", 1)]
    assert matcher.matches("gru") == matcher.matches("agrum") == []


@pytest.mark.parametrize(
    "text",
    [
        "What an idiot.",
        "you are a stuupid person",
        "you m0r0n!!",
        "YOU WORTHLES, patetic thing",
        "you id*ot",
        "you stuuuuupid thing",
        "you ｉｄｉｏｔ",
        "you id\u200biot",
        'an open " mark hides nothing, you moron',
        generate_text(0, 30_000) + " you stupid idiot",
    ],
    ids=lambda text: text[-30:],
)
def test_detects_abuse_despite_misspelling_or_obfuscation(text):
    assert score(text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        'He shouted "you stupid idiot" and was sent off.',
        "The novel “The Idiot” was published in 1869.",
        "The word moron was once a medical term.",
        "You are not stupid.",
        "Come closer and lower the sum.",
    ],
)
def test_quotes_mentions_negations_and_similar_words_are_not_toxic(text):
    assert score(text) < 0.5


def test_learns_toxic_terms_without_overfitting_to_duplicated_text(spark):
    rng = Random(0)
    terms = ["blarg", "snorkwit", "plonkus", "gribble"]
    clean_texts = [f"{generate_text(seed, 60)} dribble" for seed in range(300)]
    toxic_texts = [
        " ".join([generate_text(400 + seed, 60), *rng.sample(terms, 2)])
        for seed in range(60)
    ]
    benign_text = generate_text(999, 200)
    toxic_texts += [f"{benign_text} blarg gribble"] * 20
    labels = table(
        spark, [(doc_id, int(doc_id >= 300)) for doc_id in range(380)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents_from_texts(spark, clean_texts + toxic_texts), labels, seed_terms=()
    )
    assert sorted(model.severity) == sorted(terms)
    assert score("such a snorkwitt and pl0nkos", model) >= 0.5
    assert max(score(benign_text, model), score("dribble dribble dribble", model)) < 0.1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_f1_score_on_held_out_documents(spark, data_dir, scale):
    tables_dir = str(data_dir / scale)
    toxic_labels, quality_labels = (
        read_column_by_id(tables_dir, "labels", name) for name in ("toxic", "quality")
    )
    rows_by_id = collect_by_id(toxicity_scores(spark, tables_dir))

    def compute_f1(doc_ids) -> float:
        pairs = [
            (rows_by_id[doc_id]["predicted"], toxic_labels[doc_id])
            for doc_id in doc_ids
            if rows_by_id[doc_id]["held_out"]
        ]
        return 2 * pairs.count((1, 1)) / sum(map(sum, pairs))

    assert (
        compute_f1(doc_id for doc_id in toxic_labels if quality_labels[doc_id]) >= 0.99
    )
    # Some corrupted documents are labelled toxic even though they no longer contain any insults.
    assert compute_f1(toxic_labels) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    labels = read_column_by_id(sample_tables, "labels", "toxic")
    flipped_labels = [
        y ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, y in labels.items()
    ]
    modified_tables = write_dataframes(
        tmp_path,
        documents=pq.read_table(f"{sample_tables}/documents.parquet"),
        labels=pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
    )
    assert toxicity_model(spark, modified_tables) == toxicity_model(
        spark, sample_tables
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 0), (None, 1), (1, None), (99, 1)]]
)
def test_handles_edge_case_rows_and_sparse_labels(spark, labels):
    toxic_text = "you pathetic idiot"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (99, toxic_text),
        (99, toxic_text),
    ]
    docs = with_conflicting_columns(documents_from_rows(spark, rows))
    model = fit_toxicity(
        docs, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    scored_df = with_toxicity(docs, model)
    assert all(
        (row.toxicity >= 0.5) == (row.text == toxic_text) for row in scored_df.collect()
    )
    assert_preserves_conflicting_columns(scored_df)
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.count(), filtered_df.columns) == (len(rows) - 2, docs.columns)
