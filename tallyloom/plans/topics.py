"""Topic modelling of text files by concept decomposition (Dhillon and Modha, 2001).

Each file is an L2-normalized TF-IDF vector in which common words have small but nonzero weights.
A topic's centroid is the normalized sum of its files' vectors. Files are reassigned to the nearest
centroid until convergence (spherical k-means). The model is a distributed table with one row per
word and one column per topic, so it scales with the vocabulary, and every step is a join and a sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.operators.keys import with_key_aggregate
from tallyloom.operators.ordering import get_top_n_per_key
from tallyloom.operators.reuse import checkpoint, make_rolling_checkpoint
from tallyloom.sources.local_lists import from_rows

_TOP_WORDS_PER_TOPIC = 5
# A file at least this similar to an existing seed is a duplicate and cannot seed another topic.
_DUPLICATE_COSINE_THRESHOLD = 1 - 1e-9


def compute_topic_mixtures(
    lines_df: DataFrame, topics: int, tolerance: float = 1e-3
) -> DataFrame:
    """Return each file's ``topic_mix``, its ``main_topic`` and that topic's ``topic_words``.

    Training stops when the relative gain in total file-to-topic similarity is within ``tolerance``.
    A file's mixture is then computed by splitting each word's weight among the topics that contain
    it. Only files with no words default to a uniform mixture and a null main topic.
    """
    files_df = checkpoint(lines_df.select("file_name").distinct())
    tfidf_df = checkpoint(_build_unit_vectors(lines_df, files_df.count()))
    seeds = [
        (name, topic) for topic, name in enumerate(_select_seed_files(tfidf_df, topics))
    ]
    assignments_df = from_rows(
        lines_df.sparkSession, seeds, "file_name string, topic int"
    )

    save_checkpoint = make_rolling_checkpoint(lines_df.sparkSession, "topics")
    objective = 0.0
    while True:
        prev_objective, (model_df, objective) = objective, _compute_topic_centroids(
            tfidf_df, assignments_df, topics, save_checkpoint
        )
        if objective <= prev_objective * (1 + tolerance):
            break
        similarities_df = _sum_terms_by_file(
            tfidf_df, model_df, [F.col("weight") * t for t in _topic_columns(topics)]
        )
        assignments_df = similarities_df.select(
            "file_name", _argmax("sums").alias("topic")
        )

    total_weight = sum(_topic_columns(topics))
    shares = [
        F.col("weight") ** 2 * topic / total_weight for topic in _topic_columns(topics)
    ]
    mixtures_df = _sum_terms_by_file(tfidf_df, model_df, shares).withColumn(
        "main_topic", _argmax("sums")
    )
    topic_mix = F.coalesce("sums", F.lit([1 / topics] * topics)).alias("topic_mix")
    return (
        files_df.join(mixtures_df, "file_name", "left")
        .join(F.broadcast(_get_top_topic_words(model_df, topics)), "main_topic", "left")
        .select("file_name", topic_mix, "main_topic", "topic_words")
    )


def _build_unit_vectors(lines_df: DataFrame, file_count: int) -> DataFrame:
    """Return the normalized TF-IDF ``weight`` per file and word, and the file ``size`` in words."""
    term_freq_df = (
        lines_df.select("file_name", F.explode(words("line")).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count("*").alias("n"))
    )
    doc_freq_df = with_key_aggregate(
        term_freq_df, ["word"], {"files": F.count("*")}, spread_by="file_name"
    )
    raw_tfidf = F.col("n") * F.ln((file_count + 1) / F.col("files"))
    totals = {"squares": F.sum(F.col("raw") ** 2), "size": F.sum("n")}
    weighted_df = with_key_aggregate(
        doc_freq_df.withColumn("raw", raw_tfidf), ["file_name"], totals, "word"
    )
    weight = (F.col("raw") / F.sqrt("squares")).alias("weight")
    return weighted_df.select("file_name", "word", "size", weight)


def _select_seed_files(tfidf_df: DataFrame, topics: int) -> list[str]:
    """Greedily select large files dissimilar to earlier seeds. Random seeds merge topics."""
    seed_files: list[str] = []
    while len(seed_files) < topics:
        seeds_df = tfidf_df.filter(F.col("file_name").isin(seed_files)).select(
            "word",
            F.col("file_name").alias("start"),
            F.col("weight").alias("start_weight"),
        )
        product = F.col("weight") * F.col("start_weight")
        similarities = (
            F.sum(F.when(F.col("start") == name, product)) for name in seed_files
        )
        next_seed = (
            tfidf_df.join(seeds_df, "word", "left")
            .groupBy("file_name", "size")
            .agg(F.array_max(F.array(F.lit(0.0), *similarities)).alias("cosine"))
            .filter(F.col("cosine") < _DUPLICATE_COSINE_THRESHOLD)
            .orderBy(
                F.round(F.sqrt("size") * (1 - F.col("cosine")) ** 2, 6).desc(),
                "file_name",
            )
            .first()
        )
        if next_seed is None:
            break
        seed_files.append(next_seed.file_name)
    return seed_files


def _compute_topic_centroids(
    tfidf_df: DataFrame,
    assignments_df: DataFrame,
    topics: int,
    save_checkpoint: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, float]:
    """Return the normalized topic centroids and their total similarity to their assigned files."""
    weight_sums = (
        F.sum(F.when(F.col("topic") == topic, F.col("weight")).otherwise(0)).alias(
            f"topic_{topic}"
        )
        for topic in range(topics)
    )
    sums_df = save_checkpoint(
        tfidf_df.join(assignments_df, "file_name").groupBy("word").agg(*weight_sums)
    )
    norms = sums_df.agg(
        *(F.sqrt(F.zeroifnull(F.sum(t**2))) for t in _topic_columns(topics))
    ).first()
    normalized = {
        f"topic_{t}": F.col(f"topic_{t}") / (norm or 1) for t, norm in enumerate(norms)
    }
    return sums_df.withColumns(normalized), sum(norms)


def _sum_terms_by_file(
    tfidf_df: DataFrame, model_df: DataFrame, exprs: list[Column]
) -> DataFrame:
    sums = F.array(*map(F.sum, exprs)).alias("sums")
    return tfidf_df.join(model_df, "word").groupBy("file_name").agg(sums)


def _get_top_topic_words(model_df: DataFrame, topics: int) -> DataFrame:
    """Return one row per topic, with its highest-weighted words."""
    topic_weights = F.posexplode(F.array(*_topic_columns(topics)))
    weights_df = model_df.select("word", topic_weights.alias("main_topic", "w"))
    sort_order = [F.round("w", 9).desc(), "word"]
    return (
        get_top_n_per_key(
            weights_df.filter("w > 0"), ["main_topic"], sort_order, _TOP_WORDS_PER_TOPIC
        )
        .groupBy("main_topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "topic_words"
            )
        )
    )


def _topic_columns(topics: int) -> list[Column]:
    return [F.col(f"topic_{topic}") for topic in range(topics)]


def _argmax(array_col: str) -> Column:
    return F.array_position(array_col, F.array_max(array_col)).cast("int") - 1
