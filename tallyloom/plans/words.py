"""Word counts and reports for text files.

``lines`` has a ``line`` column, plus ``file_name`` and ``line_no`` for per-file reports.
Tokens are all space-separated fields of a line; words are the non-empty tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import adjacent_pairs
from tallyloom.functions.text import tokens, words
from tallyloom.operators.graphs import compute_page_rank
from tallyloom.operators.joins import union_with_side_flag
from tallyloom.operators.keys import MAX_HOT_KEYS, with_key_aggregate
from tallyloom.operators.ordering import get_top_n_per_key, with_running_totals
from tallyloom.operators.reuse import checkpoint
from tallyloom.session import get_parallelism
from tallyloom.sources.local_lists import from_rows

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per token, with a zero-based ``token_no`` and ``word``."""
    return lines.select(
        "*", F.posexplode(tokens("line")).alias("token_no", "word")
    ).drop("line")


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per non-empty ``word``."""
    return lines.withColumn("word", F.explode(words("line"))).drop("line")


def count_words(rows: DataFrame) -> DataFrame:
    """Count rows per ``word`` as ``n``. Frequent words are pre-aggregated before the shuffle."""
    return rows.groupBy("word").agg(F.count("*").alias("n"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add the frequency rank (``place``) and cumulative text ``coverage`` to (word, n) rows."""
    vocabulary = checkpoint(counts)
    ranked = with_running_totals(
        vocabulary,
        order=[-F.col("n"), "word"],
        totals={"place": F.lit(1), "covered": "n"},
    )
    total_words = vocabulary.agg(F.sum("n")).scalar()
    return ranked.select(
        "word", "n", "place", (F.col("covered") / total_words).alias("coverage")
    )


def build_postings(lines: DataFrame) -> DataFrame:
    """Build one posting per word and file, with its term frequency ``n`` and ``first_line``."""
    return (
        explode_words(lines)
        .groupBy("word", "file_name")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))
    )


def build_posting_lists(postings: DataFrame) -> DataFrame:
    """Collect postings into one list per word, sorted by file name."""
    return postings.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_files"),
        F.sort_array(F.collect_list(F.struct("file_name", "n", "first_line"))).alias(
            "postings"
        ),
    )


def extract_keywords(lines: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` words with the highest TF-IDF ``score`` in each file.

    Scores are compared at six decimal places so that floating-point error does not break ties.
    """
    counts = checkpoint(build_postings(lines).drop("first_line"))
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    scored = with_key_aggregate(
        counts, ["word"], {"files": F.count("*")}, spread_by="file_name"
    ).withColumn("score", F.col("n") * F.ln(n_files / F.col("files")))
    quantized_score = F.floor(F.col("score") * 1e6 + 0.5)
    top_words = get_top_n_per_key(
        scored, ["file_name"], [quantized_score.desc(), "word"], n
    )
    return top_words.select("file_name", "place", "word", "n", "score")


def rank_files_bm25(lines: DataFrame, queries: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` files per query by BM25 ``score``, among files with any query term.

    Only query terms are counted individually. Other words only contribute to file length, so just a
    few rows per file are shuffled. Scores are compared at nine decimal places, with ties broken by
    file name.
    """
    terms = sorted(
        {(query, word) for query in queries for word in query.split(" ") if word}
    )
    matched_term = F.when(
        F.col("word").isin([word for _, word in terms]), F.col("word")
    )
    counts = checkpoint(
        lines.select("file_name", F.explode_outer(words("line")).alias("word"))
        .groupBy("file_name", matched_term.alias("term"))
        .agg(F.count("word").alias("n"))
    )
    lengths = counts.groupBy("file_name").agg(F.sum("n").alias("length"))
    n_files, mean_length = lengths.agg(F.count("*"), F.avg("length")).first()

    # Both broadcast tables have at most one row per term of each query.
    doc_frequencies = counts.groupBy("term").agg(F.count("*").alias("holders"))
    query_terms = from_rows(lines.sparkSession, terms, "search string, term string")
    idf = F.log1p((n_files - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = 1 - _BM25_B + _BM25_B * F.col("length") / (mean_length or 1)
    tf_weight = (_BM25_K1 + 1) * F.col("n") / (F.col("n") + _BM25_K1 * length_norm)
    scored = (
        counts.join(F.broadcast(query_terms), "term")
        .join(F.broadcast(doc_frequencies), "term")
        .join(lengths, "file_name")
        .groupBy("search", "file_name")
        .agg(F.sum(idf * tf_weight).alias("score"))
    )
    top_files = get_top_n_per_key(
        scored, ["search"], [F.round("score", 9).desc(), "file_name"], n
    )
    return top_files.select("search", "place", "file_name", "score")


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count (``word``, ``next_word``) pairs in lines, with each one's ``share`` of ``word``'s pairs.

    Most pairs start with a frequent word. Totals for these hot keys are broadcast, so their pairs
    are shuffled once and stay spread across partitions. Only the other pairs are reshuffled by word.
    ``lines`` is scanned three times: for the totals, the hot-key pairs and the other pairs.
    """
    pairs = _count_word_pairs(lines).filter(F.col("next_word").isNotNull())
    hot_key_totals = checkpoint(_get_frequent_word_totals(lines))
    with_totals = with_key_aggregate(
        pairs,
        ["word"],
        {"total": F.sum("n")},
        spread_by="next_word",
        known=hot_key_totals,
    )
    return with_totals.select(
        "word", "next_word", "n", (F.col("n") / F.col("total")).alias("share")
    )


def compute_word_centrality(lines: DataFrame, iterations: int) -> DataFrame:
    """Compute each word's PageRank ``score`` in the directed bigram graph."""
    pairs = checkpoint(_count_word_pairs(lines).toDF("source", "target", "weight"))
    nodes = pairs.select(F.col("source").alias("node"))
    edges = pairs.filter(F.col("target").isNotNull())
    return compute_page_rank(nodes, edges, iterations).toDF("word", "score")


def compare_counts(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Combine two (word, n) DataFrames into the named count columns, with 0 for missing words."""
    is_left = F.col("is_left")
    return (
        union_with_side_flag(left, right)
        .groupBy("word")
        .agg(
            F.sum(F.when(is_left, F.col("n")).otherwise(0)).alias(left_name),
            F.sum(F.when(~is_left, F.col("n")).otherwise(0)).alias(right_name),
        )
    )


def _count_word_pairs(lines: DataFrame) -> DataFrame:
    """Count (``word``, ``next_word``) pairs. ``next_word`` is null for the last word of a line."""
    return (
        lines.select(words("line").alias("words"))
        .select(F.inline(adjacent_pairs("words", "word", "next_word")))
        .groupBy("word", "next_word")
        .agg(F.count("*").alias("n"))
    )


def _get_frequent_word_totals(lines: DataFrame) -> DataFrame:
    """Return the words that start the most bigrams, with their bigram counts as ``total``.

    Only words whose count exceeds the parallelism are ranked, so the single ranking task receives
    at most one task's share of the input, regardless of vocabulary size.
    """
    all_but_last = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    return (
        lines.select(words("line").alias("words"))
        .select(F.explode(all_but_last).alias("word"))
        .transform(count_words)
        .filter(F.col("n") > get_parallelism(lines.sparkSession))
        .orderBy(F.desc("n"), "word")
        .limit(MAX_HOT_KEYS)
        .toDF("word", "total")
    )
