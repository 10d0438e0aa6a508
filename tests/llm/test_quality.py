"""Tests for quality metrics against a Python reference, and for each rule on a violating text."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from tallyloom.llm.frames import WORD_PATTERN
from tallyloom.llm.quality import QualityRule, with_quality
from tallyloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    collect_by_id,
    documents_from_rows,
    documents_from_texts,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, collect_multiset


def reference_quality_metrics(text: str) -> dict[str, int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_python_reference(spark):
    rng = Random(0)
    alphabet = ["a", "b", "😀", "#", " ", " ", " ", "\n", "\r", "\t", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=length)) for length in range(300)),
    ]
    texts.append(
        "\n".join(f"line {line_no % 60_000} ends" for line_no in range(100_000))
    )
    for doc_id, row in collect_by_id(
        with_quality(documents_from_texts(spark, texts))
    ).items():
        expected = reference_quality_metrics(texts[doc_id] or "")
        assert {name: row[name] for name in expected} == expected


def test_each_violation_triggers_only_its_own_rule(spark):
    valid_text = generate_text(0, 120)
    lines = [generate_text(seed, 12) for seed in range(10)]
    violations = {
        "too_short": generate_text(0, 49),
        "repeated_words": f"{valid_text} {valid_text}",
        "word_length": " ".join(w if len(w) < 4 else w * 3 for w in valid_text.split()),
        "symbols": valid_text.replace("a", "a#"),
        "few_letters": " ".join(
            w if len(w) < 4 else f"{w}123" for w in valid_text.split()
        ),
        "capitals": " ".join(
            w if len(w) < 4 else w.upper() for w in valid_text.split()
        ),
        "few_stop_words": " ".join(
            word for word in valid_text.split() if len(word) > 3
        ),
        "repeated_lines": valid_text + "\nmenu" * 5,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    results = collect_by_id(
        with_quality(
            documents_from_texts(
                spark, [*violations.values(), valid_text, generate_text(0, 50)]
            )
        )
    )
    verdicts = [
        (results[doc_id]["broken_rules"], results[doc_id]["kept"])
        for doc_id in sorted(results)
    ]
    assert verdicts == [
        *(([rule_name], False) for rule_name in violations),
        ([], True),
        ([], True),
    ]


def test_handles_custom_rules_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents_from_rows(spark, [(None, "a b"), (None, "a b"), (1, "a b c")])
    )
    result = with_quality(
        docs.withColumn("kept", docs.text), [QualityRule("long", "n_words", at_most=2)]
    )
    assert collect_multiset(result.select("doc_id", "kept")) == to_multiset(
        [(None, True), (None, True), (1, False)]
    )
    assert_preserves_conflicting_columns(result)
    assert with_quality(docs, rules=[]).filter("kept").count() == 3


def test_verdicts_match_labels_in_single_pass_without_shuffle_or_udfs(
    spark, sample_tables
):
    verdicts = quality_verdicts(spark, sample_tables)
    results = collect_by_id(verdicts)
    labels = read_column_by_id(sample_tables, "labels", "quality")
    eligible_ids = [doc_id for doc_id in labels if not results[doc_id]["base_failed"]]
    assert [results[doc_id]["kept"] for doc_id in eligible_ids] == [
        labels[doc_id] == 1 for doc_id in eligible_ids
    ]
    plan = get_physical_plan(verdicts.filter("kept"))
    assert plan.count("Generate") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    num_words = 400_000
    trigram_hashes = spark.range(num_words - 2).selectExpr(
        "hash(string(id), string(id + 1), string(id + 2))"
    )
    assert trigram_hashes.distinct().count() < num_words - 2
    result = with_quality(
        documents_from_texts(spark, [" ".join(map(str, range(num_words)))])
    )
    assert result.select("n_words", "n_repeat_words").first() == (num_words, 0)
