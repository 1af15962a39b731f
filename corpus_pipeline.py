"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables. All
stages except the last preserve the input schema, including any extra columns. Every stage accepts an empty DataFrame,
and texts are never truncated.
"""

from __future__ import annotations

import argparse
import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm import bpe, decontamination, jobs, secrets, simhash, toxicity
from creditloom.llm.resuming import Step, fingerprint_files, publish_steps
from creditloom.operators.lineage import stage_to_disk
from creditloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop rows it scores as toxic. Null and empty texts are kept."""
    model = toxicity.fit_toxicity(
        jobs.read_documents(spark, sf_dir), jobs.read_training_labels(spark, sf_dir)
    )
    return toxicity.remove_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    Exact duplicates fall into the same cluster, as do all texts without words.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps with the benchmark. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept and null texts stay null."""
    return secrets.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens`` per row. Null text is treated as empty."""
    return bpe.encode_and_decode(docs, jobs.load_vocabulary()).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_to_disk(stage_fn(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like ``run``, but publish each stage's output to ``stages_dir`` as a table named after the stage.

    Later calls rerun only the stages that are incomplete or invalidated by a changed input table or tokenizer.
    """
    documents_hash, labels_hash, benchmark_hash = (
        fingerprint_files(spark, jobs.table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    )
    tokenizer_hash = hashlib.sha256(
        Path(jobs.tokenizer_path()).read_bytes()
    ).hexdigest()
    input_hashes = {
        drop_toxic: [documents_hash, labels_hash],
        drop_contaminated: [benchmark_hash],
        tokenise: [tokenizer_hash],
    }
    steps = [
        Step(
            name,
            partial(stage_fn, spark, sf_dir=sf_dir),
            input_hashes.get(stage_fn, ()),
        )
        for name, stage_fn in STAGES
    ]
    return publish_steps(jobs.read_documents(spark, sf_dir), steps, stages_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the corpus's tables as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    parser.add_argument(
        "--stages",
        help="folder that keeps each stage's result, for a later run to go on from",
    )
    arguments = parser.parse_args()
    start = partial(resume, stages_dir=arguments.stages) if arguments.stages else run
    start(build_session(), arguments.input).write.parquet(arguments.output)
