"""Queries that apply each corpus operator to a full table, as functions of (spark, tables_dir)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import new_work_path
from tallyloom.llm.bpe import BytePairCodec
from tallyloom.llm.frames import saved, sanitize_text, word_count
from tallyloom.llm.impact_search import quantise, top_inner_products
from tallyloom.llm.mixing import MixPlan, cycled_weights, plan_mix
from tallyloom.llm.near_duplicates import cluster_near_duplicates
from tallyloom.llm.quality import BASE_RULES, STOP_WORDS, stop_word_forms, with_quality
from tallyloom.llm.repeated_passages import remove_repeated_passages
from tallyloom.llm.secret_scan import (
    MODEL_KIND,
    PATTERNS,
    label_findings_by_rule,
    fit_secret_model,
    with_secrets,
)
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.token_counts import TokenCounter
from tallyloom.llm.toxicity import ToxicityModel, with_toxicity
from tallyloom.llm.toxicity_training import fit_toxicity
from tallyloom.llm.vocabularies import vocabulary_path
from tallyloom.llm.warc import read_archives, with_original, write_archives
from tallyloom.llm.workers import as_list, sliced_udf

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_REPEATS = 2


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, flagging all but the lowest id in each."""
    clusters = cluster_near_duplicates(read_corpus(spark, tables_dir, "documents"))
    return clusters.withColumn("is_duplicate", ~F.equal_null("doc_id", "class_id"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return bpe_round_trip(read_corpus(spark, tables_dir, "documents")).drop("token_ids")


def bpe_round_trip(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) using multilingual BPE."""
    codec = BytePairCodec(docs.sparkSession, vocabulary_path(RANKS_FILE))

    # Encode and decode in one UDF, because each extra UDF needs another worker process per task.
    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = codec.encode_array(texts)
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        ids_per_doc = (
            flat_ids[start:end] for start, end in pairwise(id_lists.offsets.to_pylist())
        )
        columns = {
            "n_tokens": id_lists.value_lengths(),
            "ids_sha256": _digests(ids_per_doc),
            "decoded_sha256": _digests(as_list(codec.decode_array(id_lists))),
            "token_ids": id_lists,
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    result = sliced_udf(round_trip, schema)(sanitize_text("text"))
    return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")


def _digests(contents: Iterable) -> list[str]:
    return [hashlib.sha256(content).hexdigest() for content in contents]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for every hundredth embedding."""
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 10
"""


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    docs = read_corpus(spark, tables_dir, "documents")
    doc_sizes = saved(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    doc_copies = training_mix(doc_sizes, F.col("size")).with_copies(
        doc_sizes, MIX_SHARE
    )
    return doc_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def training_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan a mix of ``MIX_SHARE`` times the corpus size, assigning ``MIX_WEIGHTS`` round-robin."""
    return plan_mix(docs, size, cycled_weights(MIX_WEIGHTS), [MIX_SHARE], MIX_REPEATS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_chunks", "removed_words", "removed_spans", "text"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs = read_corpus(spark, tables_dir, "documents")
    return with_toxicity(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_hits",
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for testing."""
    train_labels = read_corpus(spark, tables_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus(spark, tables_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    archive_dir = new_work_path(spark, "archives")
    write_archives(read_corpus(spark, tables_dir, "pages"), archive_dir)
    records_with_stats = read_archives(spark, archive_dir).withColumns(
        {
            "page_id": F.col("page_id").cast("bigint"),
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    records = saved(records_with_stats.drop("payload", "url"), "records")
    return with_original(records, ["page_id", *payload_cols]).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
    WITH measured AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), linked AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM measured
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM linked
"""


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus(spark, tables_dir, "documents")
    counter = TokenCounter(docs, vocabulary_path(PIECE_MODEL_FILE))
    counts = docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it passes, and the rules it violates."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return with_quality(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


QUALITY_VERDICTS_SQL = rf"""
    WITH cut AS (
        SELECT doc_id, coalesce(text, '') AS t,
               regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
               [l FOR l IN string_split(t, chr(10))
                  IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
    ), windows AS (
        SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE third IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) AS steps(step) GROUP BY doc_id
    ), measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n, 0) AS n_repeat_words,
               n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
               concat_ws(',',
                   if(n_words < 50, 'too_short', NULL),
                   if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
                   if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
                   if(10 * n_symbols > n_words, 'symbols', NULL),
                   if(4 * len(regexp_extract_all(t, '[^\pL\pM\x20\x09-\x0D]')) > word_chars,
                      'few_letters', NULL),
                   if(2 * len(regexp_extract_all(t, '\p{{Lu}}')) > word_chars, 'capitals', NULL),
                   if(50 * len([w FOR w IN words IF w IN {stop_word_forms(STOP_WORDS)}]) < n_words,
                      'few_stop_words', NULL),
                   if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
                   if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[-*•‣◦]')])
                      > 9 * len(lines), 'bullet_lines', NULL),
                   if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')])
                      > 3 * len(lines), 'ellipsis_lines', NULL)
               ) AS broken_rules
        FROM cut LEFT JOIN covered USING (doc_id)
    )
    SELECT * EXCLUDE (broken_rules), broken_rules = '' AS kept, broken_rules FROM measured
"""


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret count per pattern and the spans of all findings.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    model = fit_secret_model(label_findings_by_rule(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        return F.struct(
            (span["start"] - span["lead"]).alias("start"),
            F.array_position(F.lit([*PATTERNS, MODEL_KIND]), span["kind"]).alias(
                "kind_order"
            ),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        formatted = F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return F.array_join(formatted, ",")

    return with_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*PATTERNS, MODEL_KIND)).alias("spans"),
    )
