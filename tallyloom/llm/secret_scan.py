"""Detection and redaction of credentials in text.

Three regular expressions detect the obvious cases. In addition, every run of token characters that
does not look like an ordinary word is a candidate, which a character-level CNN scores in context.
The scores are calibrated on held-out findings, which are also used to choose a decision threshold
that meets the required recall.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.char_cnn import CHARACTERS_AFTER, CHARACTERS_BEFORE, CharCnn, Snippet
from tallyloom.llm.cnn_training import SHARD_WINDOWS, as_snippets, fit_cnn
from tallyloom.llm.frames import scratch_tables, sanitize_text
from tallyloom.llm.logistic import fit_logistic, predict_proba
from tallyloom.llm.secret_examples import generate_synthetic_findings
from tallyloom.llm.workers import as_list, sliced_udf

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)"""
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
MODEL_KIND = "model"

SYNTHETIC_ROWS = 8_000
PLACEHOLDER = "[SECRET]"

_KIND_ORDER = {kind: rank for rank, kind in enumerate([*PATTERNS, MODEL_KIND])}
# Ten or more token characters with a digit or a camelCase boundary, excluding trailing periods.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/.-])(?=[\w+/.-]{10})(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))"
    r"[\w+/.-]*[\w+/-](?:==?(?![\w=]))?",
    re.ASCII,
)
_HOLDOUT_MODULUS = 4
_CALIBRATION_L2_PENALTY = 1.0
# Logits are quantised to this step, so a small histogram represents any number of them exactly.
_LOGIT_STEP = 1 / 64


class Span(NamedTuple):
    """A secret's location in code points, end-exclusive. ``score`` is the model score, if any.

    The full match starts ``lead`` code points earlier, at the name the secret is assigned to.
    """

    kind: str
    start: int
    end: int
    score: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A character-level CNN with its calibration weights and decision threshold.

    ``recall`` and ``precision`` are measured at that threshold on the calibration set.
    """

    network: CharCnn
    calibration: tuple[float, ...]
    threshold: float
    recall: float
    precision: float

    def chances(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's value is a secret."""
        return predict_proba(
            _quantised_logits(self.network, snippets)[:, None], self.calibration
        )

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the findings for each text, sorted by start offset and then by kind."""
        candidates = [list(_CANDIDATE_PATTERN.finditer(text)) for text in texts]
        snippets = [
            _extract_snippet(match) for matches in candidates for match in matches
        ]
        probabilities = iter(self.chances(snippets).tolist())
        return [
            self._combined(
                text,
                [Span(MODEL_KIND, *m.span(), next(probabilities)) for m in matches],
            )
            for text, matches in zip(texts, candidates)
        ]

    def _combined(self, text: str, scored_spans: list[Span]) -> list[Span]:
        """Return regex matches plus any predicted positives that they do not fully cover."""
        scores = {(span.start, span.end): span.score for span in scored_spans}
        spans = [
            span._replace(score=scores.get(span[1:3]))
            for span in find_pattern_spans(text)
        ]
        if positives := [span for span in scored_spans if span.score >= self.threshold]:
            is_covered = _coverage_mask(text, spans)
            spans += [
                span
                for span in positives
                if not is_covered[span.start : span.end].all()
            ]
        return sorted(spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))


def with_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end, score, lead) findings in ``text_col``.

    The kind is ``model`` or a key of ``PATTERNS``; regex findings are always kept. Findings of
    different kinds may overlap. Null and empty texts have no findings. Rows are scanned
    independently, so there is no shuffle and duplicate rows get the same findings.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, score: double, lead: int>>"
    )
    scan_udf = sliced_udf(lambda texts: model.scan(as_list(texts)), return_type)
    return docs.withColumn("secrets", scan_udf(sanitize_text(text_col)))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
) -> DataFrame:
    """Redact the ``with_secrets`` findings in ``text_col``; overlapping ones share a placeholder.

    Nulls and texts without findings are left unchanged.
    """

    def redact(batch: pa.Array) -> list[str | None]:
        texts = as_list(batch)
        scanned = zip(texts, model.scan(texts))
        return [
            placeholder.join(_split_around_spans(t, spans)) if spans else None
            for t, spans in scanned
        ]

    return docs.withColumn(
        text_col,
        F.coalesce(sliced_udf(redact, "string")(sanitize_text(text_col)), text_col),
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each regex's leftmost non-overlapping matches whose secret meets the minimum length."""
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Span(
                    kind, *match.span(group), lead=match.start(group) - match.start()
                )


def label_findings_by_rule(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return (before, value, after, is_secret) training rows for candidates a rule can label.

    Assigned credentials and access keys are labelled positive. Values without letters and parts
    of email addresses are labelled negative. All documents are scanned.
    """

    def label_candidates(text: str) -> Iterator[tuple]:
        known_secrets = [
            span for span in find_pattern_spans(text) if span.kind != "hex"
        ]
        is_known_secret = _coverage_mask(text, known_secrets)
        for match in _CANDIDATE_PATTERN.finditer(text):
            before, value, after = snippet = _extract_snippet(match)
            if is_known_secret[match.start() : match.end()].all():
                yield (*snippet, True)
            elif (
                value.upper() == value.lower()
                or before.endswith("@")
                or (after.startswith("@") and not before.endswith(":"))
            ):
                yield (*snippet, False)

    return_type = "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    label_udf = sliced_udf(
        lambda texts: [list(label_candidates(text)) for text in as_list(texts)],
        return_type,
    )
    return docs.select(F.inline(label_udf(sanitize_text(text_col))))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    shard_windows: int = SHARD_WINDOWS,
    made_up_rows: int = SYNTHETIC_ROWS,
) -> SecretModel:
    """Train on labelled ``findings`` (before, value, after, is_secret) plus synthetic examples.

    All distinct findings without nulls are used; see ``fit_cnn`` for sharding. A quarter of the
    values are held out, and the entire holdout set is used to calibrate the scores. The threshold
    is lowered from 0.5 until recall reaches ``min_recall`` on both the full holdout set and its
    synthetic subset. Findings are stored in the shared checkpoint directory during fitting.
    """
    examples_df = (
        findings.dropna(subset=[*Snippet._fields, "is_secret"])
        .select(
            F.right(sanitize_text("before"), F.lit(CHARACTERS_BEFORE)),
            sanitize_text("value"),
            F.left(sanitize_text("after"), F.lit(CHARACTERS_AFTER)),
            F.col("is_secret").cast("boolean"),
        )
        .toDF(*Snippet._fields, "is_secret")
        .distinct()
        .withColumn("is_held_out", F.crc32("value") % _HOLDOUT_MODULUS == 0)
    )
    synthetic_examples = generate_synthetic_findings(made_up_rows)
    with scratch_tables(findings.sparkSession) as save:
        materialized_df = save(examples_df, "secret-findings")
        strata = {
            (_is_held_out(snippet), is_secret)
            for snippet, is_secret in synthetic_examples
        }
        if (
            len(
                strata.union(
                    materialized_df.select("is_held_out", "is_secret")
                    .distinct()
                    .collect()
                )
            )
            < 4
        ):
            raise ValueError(
                "too few findings: both secrets and harmless values are needed"
            )
        synthetic_train = [
            example for example in synthetic_examples if not _is_held_out(example[0])
        ]
        network = fit_cnn(
            materialized_df.filter("NOT is_held_out"), synthetic_train, shard_windows
        )
        corpus_counts = _logit_counts(network, materialized_df.filter("is_held_out"))

    synthetic_holdout = [
        example for example in synthetic_examples if _is_held_out(example[0])
    ]
    logits = _quantised_logits(network, [snippet for snippet, _ in synthetic_holdout])
    synthetic_counts = [
        (logit, is_secret, 1)
        for logit, (_, is_secret) in zip(logits, synthetic_holdout)
    ]
    return _calibrate_model(network, corpus_counts, synthetic_counts, min_recall)


def _quantised_logits(network: CharCnn, snippets: Sequence[Snippet]) -> np.ndarray:
    return np.rint(network.logits(snippets) / _LOGIT_STEP) * _LOGIT_STEP


def _logit_counts(network: CharCnn, findings: DataFrame) -> list[tuple]:
    """Score and aggregate all findings on the executors, then collect (logit, is_secret, count)."""
    score_udf = sliced_udf(
        lambda *columns: pa.array(_quantised_logits(network, as_snippets(*columns))),
        "double",
    )
    scored_df = findings.select(
        score_udf("value", "before", "after").alias("logit"), "is_secret"
    )
    return scored_df.groupBy("logit", "is_secret").count().collect()


def _calibrate_model(
    network: CharCnn,
    corpus_counts: list[tuple],
    synthetic_counts: list[tuple],
    min_recall: float,
) -> SecretModel:
    """Build a calibrated model from corpus and synthetic holdout (logit, is_secret, count) rows."""
    rows = sorted(
        [(*row, False) for row in corpus_counts]
        + [(*row, True) for row in synthetic_counts]
    )
    logits, is_secret, counts, is_synthetic = map(np.array, zip(*rows))
    calibration = fit_logistic(
        logits[:, None], is_secret, (0.0, 1.0), _CALIBRATION_L2_PENALTY, counts
    )
    probabilities = predict_proba(logits[:, None], calibration)

    threshold = 0.5
    desc_order = np.argsort(-probabilities)
    # Check synthetic recall separately, so a large corpus's easy positives cannot mask misses there.
    for positive_mask in (is_secret, is_secret & is_synthetic):
        if positive_mask.any():
            recalls = (
                np.cumsum((counts * positive_mask)[desc_order])
                / counts[positive_mask].sum()
            )
            threshold = min(
                threshold, float(probabilities[desc_order][recalls >= min_recall][0])
            )
    is_flagged = probabilities >= threshold
    true_positives = counts[is_flagged & is_secret].sum()
    recall = true_positives / counts[is_secret].sum()
    precision = true_positives / counts[is_flagged].sum()
    return SecretModel(network, calibration, threshold, float(recall), float(precision))


def _is_held_out(snippet: Snippet) -> bool:
    """Split by value hash, so a duplicated secret cannot leak between training and holdout sets."""
    return zlib.crc32(snippet.value.encode()) % _HOLDOUT_MODULUS == 0


def _extract_snippet(match: re.Match) -> Snippet:
    text, (start, end) = match.string, match.span()
    before = text[max(start - CHARACTERS_BEFORE, 0) : start]
    return Snippet(before, match[0], text[end : end + CHARACTERS_AFTER])


def _coverage_mask(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Return a boolean mask of the characters covered by any span."""
    is_covered = np.zeros(len(text), bool)
    for span in spans:
        is_covered[span.start : span.end] = True
    return is_covered


def _split_around_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the text segments before, between and after groups of overlapping spans."""
    yield text[: spans[0].start]
    offset = spans[0].end
    for span in spans:
        if span.start > offset:
            yield text[offset : span.start]
        offset = max(offset, span.end)
    yield text[offset:]
