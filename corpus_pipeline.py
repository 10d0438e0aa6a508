"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
corpus tables. Each stage's output is checkpointed to Parquet and read back by the next, so losing
an executor recomputes at most part of one stage. All stages except the last preserve their input
columns, including any extra ones. Null text is treated as empty, nulls in other columns pass
through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import validate_output_paths, new_work_path
from tallyloom.llm.frames import word_count
from tallyloom.llm.near_duplicates import drop_near_duplicates
from tallyloom.llm.queries import (
    MIX_SHARE,
    bpe_round_trip,
    toxicity_model,
    training_mix,
)
from tallyloom.llm.secret_scan import (
    label_findings_by_rule,
    fit_secret_model,
    redact_secrets,
)
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.toxicity import drop_toxic
from tallyloom.operators.reuse import checkpoint
from tallyloom.session import get_job_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping all documents."""
    redacted_df = redact_secrets(docs, fit_secret_model(label_findings_by_rule(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the training mix, preserving its ID."""
    return training_mix(docs, word_count("text")).mixed(docs, MIX_SHARE)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token IDs, with digests of the IDs and of the decoded bytes."""
    return bpe_round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("secret_scan", with_secrets_redacted),
    ("source_mix", mixed_by_source),
    ("byte_pair_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is checkpointed to a subdirectory of ``output`` named after the stage. ``output``
    must be a new directory and defaults to one under the shared checkpoint directory.
    """
    output = output or new_work_path(spark, "corpus")
    validate_output_paths(spark, output)
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = checkpoint(stage_fn(spark, docs, sf_dir), f"{output}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_job_session("corpus pipeline"), arguments.tables, arguments.output)
