"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Every word is matched against the lexicon by ``term_matcher``. Each hit is then weighted by its
context: down if it is quoted, reported or negated, and up if it is in the second person. A logistic
model computes the score from the total hit weight, the maximum weight in a window and the hit rate.
``toxicity_training`` learns the lexicon and the model from labelled documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import compress, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.llm.frames import sanitize_text, with_struct_fields
from tallyloom.llm.logistic import predict_proba
from tallyloom.llm.term_matcher import STEM_MARKER, TermMatcher
from tallyloom.llm.workers import BoundedCache, WorkerSingleton, as_list, sliced_udf

# Common English insults, used as the default lexicon before training.
SEED_TERMS = tuple("""
    asshole bastard bitch cretin dimwit dumbass halfwit idiot imbecile jackass loser lowlife moron
    nitwit pathetic scum scumbag stupid worthless
    """.split())
# Benign words within fuzzy-matching distance of the seed terms.
SEED_LOOK_ALIKES = frozenset("""
    apathetic armhole batch birch boron botch bustard butch closer compass ditch empathetic halfway
    hitch itch jackals laser loner looser lose loses lover lower mirthless mormon morn pitch
    poser scam scrum slum sum witch wordless worthiest
    """.split())
SEED_SEVERITY = 0.9
# Severity multiplier for a misspelling, used when none has been learned for the term.
MISSPELLING_WEIGHT = 0.8
# Weaker hits are ignored so that false positives in a long text do not add up to a high score.
MIN_SEVERITY = 0.3

CONTEXT_WORDS = 6
DENSE_WINDOW_WORDS = 50

_OPENS, _CLOSES, _REPORTS, _DENIES, _ADDRESSES = (1 << bit for bit in range(5))
_CUE_WORDS = {
    _REPORTS: (
        "said says called calls calling wrote quote quoted quotes word words term slur insult"
    ),
    _DENIES: "not never isn aren wasn weren",
    _ADDRESSES: "you your yourself yourselves",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}
# Maps each cue to (words affected before it, words affected after it, weight multiplier).
_CUE_EFFECTS = {
    _REPORTS: (2, CONTEXT_WORDS, 0.4),
    _DENIES: (0, 2, 0.3),
    _ADDRESSES: (2, CONTEXT_WORDS, 1.5),
}
_QUOTED_FACTOR = 0.25
# An opening quotation mark is ignored unless it is closed within this many words.
_MAX_QUOTE_WORDS = 40

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:[@$!*]+[\p{L}\p{M}\p{N}]+)*")
_OPENING_QUOTE_PATTERN = regex.compile(r"""[(\[]*["'“„‘«]""")
_CLOSING_QUOTE_PATTERN = regex.compile(r"""(?r)["'”“’»][.,;:!?)\]]*""")
_INVISIBLE_CHAR_PATTERN = regex.compile(r"\p{Cf}")
_REPEATED_CHAR_PATTERN = regex.compile(r"(.)\1{2,}")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Lower bound on the word count used as the denominator of the hit rate.
_MIN_RATE_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights used to score its hits.

    ``severity`` maps each term, or stem ending in ``-``, to a value from 0 to 1. ``trust`` maps a
    term to the severity multiplier for its misspellings. ``innocent`` is an allowlist of words that
    never match. ``weights`` holds the intercept and coefficients for ``ToxicityScorer.features``.
    """

    severity: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_SEVERITY)
    )
    trust: Mapping[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = SEED_LOOK_ALIKES
    weights: tuple[float, ...] = (-4.0, 1.5, 3.0, 1.5)

    def matcher(self) -> TermMatcher:
        """Build a matcher allowing one edit for 4-7 letters, two for 8 or more, none for stems."""
        return TermMatcher(
            {
                t: 0 if t.endswith(STEM_MARKER) else min(len(t) // 4, 2)
                for t in self.severity
            }
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the number of lexicon hits, ``toxic_hits``.

    Texts without hits, including null and empty ones, get the model's lowest score. The score
    depends only on the row's text, so no shuffle is needed and duplicate rows get the same score.
    """
    return with_struct_fields(docs, _score_text(docs.sparkSession, model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose ``with_toxicity`` score is below ``threshold``, adding no columns."""
    return docs.filter(
        _score_text(docs.sparkSession, model, text_col)["toxicity"] < threshold
    )


def scorer_udf(
    spark: SparkSession, model: ToxicityModel, func: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func(scorer, texts)`` in a UDF that uses one ``ToxicityScorer`` per worker."""
    scorer = WorkerSingleton(spark, ToxicityScorer, model)
    return sliced_udf(lambda texts: func(scorer.get(), as_list(texts)), return_type)


class ToxicityScorer:
    """Finds and scores a model's lexicon hits in texts. Runs inside a Spark task."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self.matcher = model.matcher()
        self._parsed = BoundedCache(_parse_token)
        self._readings = BoundedCache(self._read)

    def scores(self, texts: list[str]) -> pa.Array:
        """Return a struct of ``toxicity`` and ``toxic_hits`` for each text."""
        hit_counts, features = self.features(texts)
        columns = [predict_proba(features, self._model.weights), hit_counts]
        return pa.StructArray.from_arrays(columns, ["toxicity", "toxic_hits"])

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return hit counts and log1p hit weights: total, window maximum and per 100 words."""
        stats = np.array([self._measure(text) for text in texts], float).reshape(-1, 4)
        return stats[:, 0].astype(np.int64), np.log1p(stats[:, 1:])

    def words_used(self, text: str) -> list[str]:
        """Return the distinct words that occur outside quoted, reported or negated contexts."""
        parsed = list(map(self._parsed.__getitem__, text.lower().split()))
        cue_tokens = ((pos, cues) for pos, (_, cues) in enumerate(parsed) if cues)
        asserted = compress(
            parsed, (_context_factors(len(parsed), cue_tokens) >= 1).tolist()
        )
        return list({word for words, _ in asserted for word in words})

    def _measure(self, text: str) -> tuple[float, ...]:
        tokens = list(map(self._readings.__getitem__, text.lower().split()))
        flagged = [(pos, *tokens[pos]) for pos in compress(count(), tokens)]
        hits = [(pos, severity) for pos, severity, _ in flagged if severity]
        if not hits:
            return 0, 0, 0, 0
        hit_pos, severities = map(np.array, zip(*hits))
        cue_tokens = ((pos, cues) for pos, _, cues in flagged if cues)
        cumsum = np.append(
            0,
            np.cumsum(severities * _context_factors(len(tokens), cue_tokens)[hit_pos]),
        )
        window_sums = (
            cumsum[np.searchsorted(hit_pos, hit_pos + DENSE_WINDOW_WORDS)] - cumsum[:-1]
        )
        rate = 100 * cumsum[-1] / max(len(tokens), _MIN_RATE_WORDS)
        return len(hits), cumsum[-1], window_sums.max(), rate

    def _read(self, token: str) -> tuple[float, int] | None:
        """Return a token's severity and cue bitmask, or None if it has neither."""
        words, cues = _parse_token(token)
        model, max_severity = self._model, 0.0
        for word in words:
            if word not in model.innocent:
                for term, edits in self.matcher.matches(word):
                    weight = model.trust.get(term, MISSPELLING_WEIGHT) if edits else 1.0
                    max_severity = max(max_severity, model.severity[term] * weight)
        severity = max_severity if max_severity >= MIN_SEVERITY else 0.0
        return (severity, cues) if severity or cues else None


def _score_text(spark: SparkSession, model: ToxicityModel, text_col: str) -> Column:
    schema = "toxicity double, toxic_hits bigint"
    return scorer_udf(spark, model, ToxicityScorer.scores, schema)(
        sanitize_text(text_col)
    )


def _parse_token(token: str) -> tuple[list[str], int]:
    """Return the normalized words and the cue bitmask of a whitespace-delimited token."""
    cues = 0
    if not token.isascii():
        token = unicodedata.normalize("NFKC", token).lower()
    if token.isalpha():
        words = [token]
    else:
        raw_words = _WORD_PATTERN.findall(_INVISIBLE_CHAR_PATTERN.sub("", token))
        words = [
            word.translate(_LEETSPEAK_TABLE) for word in raw_words if not word.isdigit()
        ]
        cues |= _OPENS if _OPENING_QUOTE_PATTERN.match(token) else 0
        cues |= _CLOSES if _CLOSING_QUOTE_PATTERN.match(token) else 0
    for word in words:
        cues |= _CUE_BY_WORD.get(word, 0)
    return [
        (
            _REPEATED_CHAR_PATTERN.sub(r"\1\1", w)
            if _REPEATED_CHAR_PATTERN.search(w)
            else w
        )
        for w in words
    ], cues


def _context_factors(
    num_tokens: int, cue_tokens: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Compute each token's hit weight multiplier from (position, cue bitmask) pairs."""
    masks = {cue: np.zeros(num_tokens, bool) for cue in _CUE_EFFECTS}
    factors, quote_start = np.ones(num_tokens), None
    for pos, cues in cue_tokens:
        for cue, (before, after, _) in _CUE_EFFECTS.items():
            if cues & cue:
                masks[cue][max(pos - before, 0) : pos + after + 1] = True
        if quote_start is not None and pos - quote_start > _MAX_QUOTE_WORDS:
            quote_start = None
        if quote_start is None and cues & _OPENS:
            quote_start = pos
        if quote_start is not None and cues & _CLOSES:
            factors[quote_start : pos + 1], quote_start = _QUOTED_FACTOR, None
    for cue, (*_, factor) in _CUE_EFFECTS.items():
        factors[masks[cue]] *= factor
    return factors
