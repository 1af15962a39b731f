"""Corpus-wide report jobs, one per operator, using production settings.

``folder`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``. Each report has one
row per document or page. Texts, tokens and spans are summarised as counts and SHA-256 digests so that runs are cheap
to compare; call the operators directly for the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.literals import is_in
from creditloom.llm import (
    bpe,
    decontamination,
    grading,
    passages,
    quality,
    secrets,
    sharding,
    simhash,
    toxicity,
    urls,
)
from creditloom.operators.parallel import repartition_small_scan

N_SHARDS = 24
ARROW_BATCH_BYTES = 4 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
# Hold out the labels of 25% of the documents from training, for model evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"
URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a corpus table."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has too few files.

    Also lowers the session's Arrow batch size limit, unless one is already configured. With Spark's default, every
    Python worker would hold several 64 MB batches of texts or tokens.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) or str(ARROW_BATCH_BYTES),
    )
    return repartition_small_scan(read_table(spark, folder, "documents"))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer's vocabulary."""
    return bpe.Vocabulary.load(tokenizer_path(tokenizer_dir))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark (10-word match window) and the items matched."""
    contamination_df = decontamination.find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.selectExpr(
        "*", "sort_array(array_distinct(matches.item_id)) AS items"
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.n_words), 0) AS longest_match",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, folder))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, folder), load_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 50-byte substrings seen in earlier documents."""
    deduplicated_df = passages.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    n_removed_expr = (
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )
    return deduplicated_df.selectExpr("*", n_removed_expr).selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest for the three base rule kinds."""
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    base_secrets_expr = f"filter(secrets, span -> {is_in('span.kind', kinds)})"
    return secrets.find_secrets(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({span_list_template.format(base_secrets_expr)}, 256) AS base_sha256",
        f"{span_list_template.format('secrets')} AS spans",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected grade and whether it passes the quality probability threshold.

    The ``quality`` and ``toxic`` labels map to three grades: 0 (low quality), 1 (good but toxic), 2 (good, non-toxic).
    """
    docs = read_documents(spark, folder)
    grade_expr = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END AS grade"
    model = grading.fit_grade_model(
        docs,
        read_training_labels(spark, folder).selectExpr("doc_id", grade_expr),
        n_grades=3,
    )
    return grading.grade_documents(docs, model)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's assignment to one of 24 shards balanced by byte size."""
    assignments_df = sharding.assign_shards(
        read_table(spark, folder, "documents"), n_shards=N_SHARDS
    )
    return assignments_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(
    spark: SparkSession, folder: str, max_trusted: int = 200_000
) -> DataFrame:
    """Report each document's counts, its similarity to trusted text, and whether it passes the quality filter.

    The raw model is fitted on all documents, and the trusted model on up to ``max_trusted`` labelled as high quality.
    """
    docs = read_documents(spark, folder)
    trusted_labels_df = read_training_labels(spark, folder).filter("quality = 1")
    return quality.evaluate_quality(
        docs,
        quality.fit_log_ratios(
            docs, quality.sample_trusted_texts(docs, trusted_labels_df, max_trusted)
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, with the matching rule unless the model decided."""
    pages_df = read_table(spark, folder, "pages")
    return urls.classify_urls(pages_df, URL_RULES, urls.count_words(pages_df))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, its predicted label, and whether it is in the holdout set."""
    docs = read_documents(spark, folder)
    scores_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    )
    predicted_expr = f"int(score >= {toxicity.TOXICITY_THRESHOLD}D) AS predicted"
    return scores_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", predicted_expr
    )
