"""Test secret patterns, CNN training and reported findings. All credentials here are fake."""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import replace
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest

from tallyloom.llm import char_cnn
from tallyloom.llm.char_cnn import CharCnn, train_cnn
from tallyloom.llm.queries import secret_findings
from tallyloom.llm.secret_examples import generate_synthetic_findings
from tallyloom.llm.secret_scan import (
    label_findings_by_rule,
    fit_secret_model,
    find_pattern_spans,
    redact_secrets,
    with_secrets,
)
from tallyloom.llm.tables import read_corpus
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
from tests.support import to_multiset, collect_multiset

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
HEX = "0123456789abcdef"
RANDOM_TOKEN = "".join(Random(1).choices(ascii_letters + digits, k=36))


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    docs = read_corpus(spark, sample_tables, "documents")
    return fit_secret_model(label_findings_by_rule(docs))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("PassWord' : 'twelve_chars", [("assign", "twelve_chars")]),
        ("apikey=eleven_char", []),
        ("token=token: twelve_chars", []),
        (
            "ſecret=twelve_chars to\N{KELVIN SIGN}en=twelve_chars token\t=twelve_chars",
            [],
        ),
        ("xAKIA" + "Z" * 14, [("access", "AKIA" + "Z" * 14)]),
        ("AKIA" + "Z" * 13, []),
        (f"g{HEX}g {HEX[1:]} {HEX.upper()}", [("hex", HEX)]),
        (f"😀 api_key={HEX}.", [("assign", f"{HEX}."), ("hex", HEX)]),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pattern_spans(text)
    ] == expected


def test_gradients_match_finite_differences():
    snippets, labels = zip(*generate_synthetic_findings(12))
    initial_network = train_cnn(snippets, np.array(labels), steps=1)
    network = CharCnn(
        {name: layer.astype(float) for name, layer in initial_network.layers.items()}
    )
    windows, snippet_indices = char_cnn._encode_windows(snippets)
    targets = np.array(labels, float)[snippet_indices]

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed_network = CharCnn(
            network.layers | {name: network.layers[name] + delta}
        )
        logits = perturbed_network.forward(windows)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(windows, targets).items():
        perturbation = np.random.default_rng(0).normal(0, 1e-8, gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert central_difference == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-14
        )


def test_recall_and_calibration_on_unseen_findings(model):
    snippets, labels = zip(*generate_synthetic_findings(4000, seed=1))
    probabilities = model.chances(snippets)
    is_secret = np.array(labels)
    is_reported = probabilities >= model.threshold
    assert model.recall >= 0.99
    assert (
        is_reported[is_secret].mean() >= 0.98 and is_secret[is_reported].mean() >= 0.97
    )
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)
    assert np.mean((probabilities - is_secret) ** 2) < 0.02


def test_threshold_is_lowered_to_meet_min_recall_with_noisy_labels(spark):
    rng = Random(0)
    rows = [
        (*snippet, label or rng.random() < 0.1)
        for snippet, label in generate_synthetic_findings(3000)
    ]
    findings = table(spark, [*rows, *rows, (None, None, None, None)], FINDINGS_SCHEMA)
    high_recall_model = fit_secret_model(findings, min_recall=0.98, made_up_rows=0)
    assert high_recall_model.threshold < 0.3 and high_recall_model.recall >= 0.98


def test_rule_based_labelling_covers_all_documents(spark):
    docs = spark.range(0, 21_000, 1, 2).selectExpr(
        "concat('token=made_up_key_', id) AS text"
    )
    assert label_findings_by_rule(docs).filter("is_secret").distinct().count() == 21_000


def test_training_and_threshold_tuning_use_all_findings(spark):
    rng = Random(0)
    noisy_examples = [
        (s, label ^ (rng.random() < 0.05))
        for s, label in generate_synthetic_findings(14_000)
    ]
    findings = table(
        spark, [(*snippet, label) for snippet, label in noisy_examples], FINDINGS_SCHEMA
    )
    fitted_model = fit_secret_model(findings, min_recall=0.9, made_up_rows=0)

    snippets, labels = zip(
        *(row for row in noisy_examples if zlib.crc32(row[0].value.encode()) % 4 == 0)
    )
    is_reported = fitted_model.chances(snippets) >= fitted_model.threshold
    is_secret = np.array(labels)
    assert fitted_model.recall == is_reported[is_secret].mean() >= 0.9
    assert fitted_model.precision == is_secret[is_reported].mean() >= 0.9

    def fit_weights(df):
        return fit_secret_model(df, made_up_rows=0).network.weights()

    long_value = next(
        v for n in range(600, 700) if zlib.crc32((v := "7" * n).encode()) % 4
    )
    extended_findings = findings.union(
        table(spark, [("", long_value, "", False)], FINDINGS_SCHEMA)
    )
    assert np.array_equal(
        fit_weights(findings.repartition(3)), fitted_model.network.weights()
    )
    assert not np.array_equal(
        fit_weights(extended_findings), fitted_model.network.weights()
    )


def test_training_epoch_covers_all_windows(monkeypatch):
    windows, _ = char_cnn._encode_windows(
        [snippet for snippet, _ in generate_synthetic_findings(300)]
    )
    labels = np.arange(len(windows)) % 10 == 0
    seen = set()
    network = train_cnn([], np.array([], bool), steps=0)

    def record_batch(_, batch, targets):
        seen.update(map(bytes, batch))
        return {}

    monkeypatch.setattr(CharCnn, "gradients", record_batch)
    network.trained(
        windows, labels, char_cnn.steps_per_epoch(labels), np.random.default_rng(0)
    )
    assert seen == set(map(bytes, windows))


@pytest.mark.parametrize(
    "before, value, is_secret",
    [
        ("push with ", f"ghp_{RANDOM_TOKEN}", True),
        ("Authorization: Bearer ", RANDOM_TOKEN, True),
        ("postgres://admin:", RANDOM_TOKEN[:18], True),
        ("see request ", "3f2b8c1e-9a4d-4e7f-b1c2-5d6e7f8a9b0c", False),
        ("then call ", "getElementsByTagName", False),
        ("it lies in ", "/usr/lib/python3/packages", False),
        ("from host ", "192.168.100.200", False),
    ],
)
def test_model_detects_secrets_missed_by_patterns(model, before, value, is_secret):
    text = f"{generate_text(0, 20_000)} {before}{value} and so on"
    (spans,) = model.scan([text])
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("model", value)
    ] * is_secret


def test_model_has_low_false_positive_rate_on_larger_corpus(model, data_dir):
    texts = list(
        read_column_by_id(str(data_dir / "sf0.1"), "documents", "text").values()
    )
    model_spans = [
        span for spans in model.scan(texts) for span in spans if span.kind == "model"
    ]
    assert len(model_spans) <= len(texts) / 2000


def test_pattern_findings_are_reported_regardless_of_model_score(model):
    (spans,) = replace(model, threshold=2.0).scan([f"commit {HEX} ghp_{RANDOM_TOKEN}"])
    assert [span[:3] for span in spans] == [("hex", 7, 23)]


def test_redaction_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    text_with_secrets = f"é token={HEX}x{HEX} and ghp_{RANDOM_TOKEN}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_secrets),
        (None, text_with_secrets),
        (50, "Q7" * 100_000 + " end"),
    ]
    docs = with_conflicting_columns(documents_from_rows(spark, rows))
    redacted_df = redact_secrets(docs, model, "*")
    expected = [
        (doc_id, "*" if text == "a" * 20_000 else text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_multiset(
        redacted_df.filter("NOT doc_id <=> 50").select("doc_id", "text")
    ) == to_multiset(expected + [(None, "é token=* and *")] * 2)
    assert redacted_df.columns == docs.columns
    assert_preserves_conflicting_columns(
        with_secrets(docs, model), replaced=("secrets",)
    )


def test_report_orders_spans_by_start_and_kind(spark, tmp_path):
    tables_dir = write_dataframes(
        tmp_path,
        documents=documents_from_texts(
            spark, [f"😀 ghp_{RANDOM_TOKEN} secret={HEX}", None]
        ),
    )
    rows_by_id = collect_by_id(secret_findings(spark, tables_dir))
    pattern_spans = "assign:43:66,hex:50:66"
    assert [tuple(rows_by_id[doc_id].values()) for doc_id in (0, 1)] == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"model:2:42,{pattern_spans}",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_report_spans_cover_full_matches(spark, tmp_path):
    expected = {
        "é PassWord' : 'twelve_chars'": (1, 0, 0, "assign:2:27"),
        "api_key=AKIA" + "Z" * 14: (1, 1, 0, "assign:0:26,access:8:26"),
        f"{HEX}apikey=twelve_chars": (1, 0, 1, "hex:0:17,assign:16:35"),
        "password = eleven_char": (0, 0, 0, ""),
    }
    rows_by_id = collect_by_id(
        secret_findings(
            spark,
            write_dataframes(
                tmp_path, documents=documents_from_texts(spark, list(expected))
            ),
        )
    )
    for doc_id, (*counts, pattern_spans) in enumerate(expected.values()):
        digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert tuple(rows_by_id[doc_id].values())[1:5] == (*counts, digest)
