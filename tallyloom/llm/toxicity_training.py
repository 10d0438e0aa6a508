"""Train a toxicity lexicon, its allowlist and the model weights on labelled documents.

Spark computes toxic and clean document frequencies for each word and stem. Terms significantly
associated with the toxic class become candidates. Many of these associations are spurious, caused
by a single long or heavily duplicated toxic text, so the toxic documents are then attributed to the
candidates, and candidates that account for none are dropped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.llm.frames import scratch_tables, sanitize_text
from tallyloom.llm.logistic import fit_logistic
from tallyloom.llm.term_matcher import STEM_MARKER
from tallyloom.llm.toxicity import (
    MIN_SEVERITY,
    MISSPELLING_WEIGHT,
    SEED_SEVERITY,
    SEED_TERMS,
    ToxicityScorer,
    ToxicityModel,
    scorer_udf,
)
from tallyloom.llm.words import group_indices
from tallyloom.llm.workers import sliced_udf

TRAINING_ROWS = 20_000
MAX_TERMS = 2_000

_MAX_CANDIDATES = 50_000
_MAX_LOOK_ALIKES = 200_000
_MAX_WORD_LENGTH = 40
_STEM_LENGTHS = range(4, 9)
_MIN_STEM_FORMS = 3
_MIN_PURITY = 0.6
# Strength of the background component, which absorbs toxic documents that no candidate explains.
_BACKGROUND_STRENGTH = 0.01
_MIN_EXPLAINED_DOCUMENTS = 1.0
_TOLERANCE = 1e-3
_L2_PENALTY = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    training_rows: int = TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``training_rows`` labelled documents, sampled by key hash.

    The lexicon contains the ``seed_terms`` that the labels do not contradict, plus up to
    ``max_terms`` learned terms. Rows with a null key or label are ignored, and a key with multiple
    labels is toxic if any of them is. With no labels, the result is the seed-term model.
    """
    sampled_labels = (
        labels.select(
            F.col(key_col).alias("id"),
            (F.col(label_col).cast("int") > 0).alias("is_toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training_rows)
    )
    labelled = (
        docs.select(F.col(key_col).alias("id"), sanitize_text(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "is_toxic")
        .agg(F.max("text").alias("text"))
    )
    spark = docs.sparkSession
    words_udf = scorer_udf(spark, ToxicityModel(), _extract_words, "array<string>")
    with scratch_tables(spark) as save:
        examples = save(labelled.withColumn("words", words_udf("text")), "examples")
        vocabulary = save(_build_vocabulary(examples), "vocabulary")
        model = ToxicityModel(
            _build_lexicon(examples, vocabulary, seed_terms, max_terms)
        )
        return _fit_weights(_fit_look_alikes(model, vocabulary), examples)


def _extract_words(reader: ToxicityScorer, texts: list[str]) -> list[list[str]]:
    return [
        [w for w in reader.words_used(text) if len(w) <= _MAX_WORD_LENGTH]
        for text in texts
    ]


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that use each word."""
    return (
        examples.select("is_toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
        )
    )


def _build_lexicon(
    examples: DataFrame,
    vocabulary: DataFrame,
    seed_terms: Sequence[str],
    max_terms: int,
) -> dict[str, float]:
    """Map each selected term to its severity: its toxic rate, smoothed by one clean pseudocount."""
    candidates = _select_candidate_terms(vocabulary)
    attributed = _attribute_documents(examples.filter("is_toxic"), candidates)
    top_indices = np.argsort(-attributed, kind="stable")[:max_terms]
    learned = (
        candidates[i] for i in top_indices if attributed[i] >= _MIN_EXPLAINED_DOCUMENTS
    )
    severity = {term: toxic / (toxic + clean + 1) for term, toxic, clean in learned}

    seed_rows = vocabulary.filter(F.col("word").isin(list(seed_terms))).collect()
    seed_counts = {word: (toxic, clean) for word, toxic, clean in seed_rows}
    prior_count = SEED_SEVERITY / (1 - SEED_SEVERITY)
    for term in seed_terms:
        toxic, clean = seed_counts.get(term, (0, 0))
        severity[term] = (toxic + prior_count) / (toxic + prior_count + clean + 1)
    return {term: value for term, value in severity.items() if value >= MIN_SEVERITY}


def _select_candidate_terms(vocabulary: DataFrame) -> list[Row]:
    """Return (term, toxic, clean) for toxicity-associated words and stems, by significance."""
    toxic, clean = F.col("toxic"), F.col("clean")
    vocab_size, base_rate = vocabulary.agg(
        F.count("*"), F.try_divide(F.sum(toxic), F.sum(toxic + clean))
    ).first()
    if not base_rate or base_rate == 1:
        return []
    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_MARKER)),
        )
        for n in _STEM_LENGTHS
    )
    rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - rate) / (1 - base_rate))
    )
    return (
        vocabulary.withColumn("term", F.explode(F.array("word", *stems)))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.count("*").alias("forms"),
        )
        .filter(
            ~F.col("term").endswith(STEM_MARKER) | (F.col("forms") >= _MIN_STEM_FORMS)
        )
        # Among n uninformative words, about one reaches a likelihood ratio of n by chance.
        .filter(
            (rate > max(_MIN_PURITY, base_rate))
            & (log_likelihood_ratio > math.log(vocab_size))
        )
        .orderBy(log_likelihood_ratio.desc(), F.length("term").desc(), "term")
        .select("term", "toxic", "clean")
        .take(_MAX_CANDIDATES)
    )


def _attribute_documents(
    toxic_examples: DataFrame, candidates: list[Row]
) -> np.ndarray:
    """Estimate the number of toxic documents attributable to each candidate.

    Each document is split among its candidates in proportion to their strength. Each strength is
    then recomputed from the candidate's attributed and clean counts, repeating until convergence.
    """
    if not candidates:
        return np.zeros(0)
    ranks = {candidate["term"]: rank for rank, candidate in enumerate(candidates)}

    def find_best_candidates(words: list[str]) -> list[int]:
        word_terms = (
            [word, *(word[:n] + STEM_MARKER for n in _STEM_LENGTHS)] for word in words
        )
        matches = (
            [ranks[term] for term in terms if term in ranks] for terms in word_terms
        )
        return sorted(min(word_ranks) for word_ranks in matches if word_ranks)

    match_udf = sliced_udf(
        lambda rows: list(map(find_best_candidates, rows.to_pylist())), "array<int>"
    )
    matches = (
        toxic_examples.select("id", match_udf("words").alias("uses"))
        .toArrow()
        .sort_by("id")["uses"]
    )
    term_idx = pc.list_flatten(matches).to_numpy()
    doc_idx = group_indices(pc.list_value_length(matches).to_numpy())
    clean = np.array([candidate["clean"] for candidate in candidates])

    strength = np.ones(len(candidates))
    while True:
        share = strength[term_idx] / (
            np.bincount(doc_idx, strength[term_idx])[doc_idx] + _BACKGROUND_STRENGTH
        )
        attributed = np.bincount(term_idx, share, len(candidates))
        strength, prev_strength = attributed / (attributed + clean + 1), strength
        if np.abs(strength - prev_strength).max() < _TOLERANCE:
            return attributed


def _fit_look_alikes(model: ToxicityModel, vocabulary: DataFrame) -> ToxicityModel:
    """Learn the allowlist of false-positive matches and each term's weight for unseen misspellings.

    Words that occur only once are a proxy for unseen words, as in Good-Turing estimation.
    """

    def match_words(scorer: ToxicityScorer, words: list[str]) -> list:
        return list(map(scorer.matcher.matches, words))

    return_type = "array<struct<term: string, edits: int>>"
    match_udf = scorer_udf(vocabulary.sparkSession, model, match_words, return_type)
    matched_rows = (
        vocabulary.withColumn("matches", match_udf("word"))
        .filter(F.size("matches") > 0)
        .orderBy(F.desc("clean"), "word")
        .take(_MAX_LOOK_ALIKES)
    )
    allowlist = set(model.innocent) - set(model.severity)
    singleton_labels = defaultdict(list)
    for word, toxic, clean, matches in matched_rows:
        if word not in model.severity and clean > toxic:
            allowlist.add(word)
        if toxic + clean == 1 and all(edits for _, edits in matches):
            for term, _ in matches:
                singleton_labels[term].append(toxic)
    weights = {
        t: (sum(labels) + MISSPELLING_WEIGHT) / (len(labels) + 1)
        for t, labels in singleton_labels.items()
    }
    return replace(model, innocent=frozenset(allowlist), trust=weights)


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    def extract_features(scorer: ToxicityScorer, texts: list[str]) -> list:
        return scorer.features(texts)[1].tolist()

    features_udf = scorer_udf(
        examples.sparkSession, model, extract_features, "array<double>"
    )
    table = (
        examples.select("id", "is_toxic", features_udf("text").alias("x"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        pc.list_flatten(table["x"]).to_numpy().reshape(-1, len(model.weights) - 1)
    )
    labels = table["is_toxic"].to_numpy().astype(float)
    weights = fit_logistic(features, labels, model.weights, _L2_PENALTY)
    return replace(model, weights=weights)
