"""URL filtering with allow/block rules, falling back to a naive Bayes classifier on URL tokens.

Host names have no word separators, so they are segmented with the Viterbi algorithm under a unigram model built from
the page text. The word counts and classifier weights are joined as DataFrames, so neither is capped in size or
collected to the driver. Each distinct host is segmented once and each distinct URL is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from creditloom.functions.literals import case_when, literal, is_in
from creditloom.llm.texts import (
    apply_arrow_udf,
    build_byte_class_table,
    iter_text_chunks,
    tokenize_texts,
)
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import stage_to_disk

MAX_WORD_LETTERS = 20

# Keywords that label a host as a blocked training example: gambling, pharmacy spam, adult sites, advertising and fraud.
BLOCKED_TOPICS = (
    *("casino", "poker", "bets", "betting", "jackpot", "lottery"),
    *("pills", "viagra", "cialis"),
    *("adult", "porn", "xxx", "escort"),
    *("ads", "adserver", "spam"),
    *("phishing", "malware", "warez", "payday"),
)

# Minimum relative frequency of a topic keyword, so that segmentation finds it even if no page contains it.
_TOPIC_PRIOR = 1e-5
_LETTER_CLASSES = build_byte_class_table(rb"[a-z\x80-\xff]")
_SITE_KEYS = ["host", "path"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def fits(self) -> str:
        """Return a SQL predicate that tests whether the ``host`` and ``path`` columns match this rule."""
        return f"endswith(concat('.', host), {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, the ASCII-lowercased ``host`` and ``path``. The last two are empty if the URL lacks ``://``."""
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return pages.selectExpr("page_id", f"{lowercase_host} AS host", f"{path} AS path")


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch.column(0), 8 << 20):
            words = tokenize_texts(chunk, _LETTER_CLASSES, lower=True)
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.ids)}
            )


def count_words(pages: DataFrame) -> DataFrame:
    """Return the count ``n`` of each a-z ``word`` across all pages' ``html``, excluding tags."""
    texts = pages.selectExpr(
        "binary(regexp_replace(coalesce(html, ''), '<[^<>]*+>|&[a-z]++;', ' ')) AS text"
    )
    partial_counts = texts.mapInArrow(
        _count_batch_words, "word binary, n bigint"
    ).selectExpr("string(word) AS word", "n")
    return aggregate(
        partial_counts.filter(f"word RLIKE '^[a-z]{{1,{MAX_WORD_LETTERS}}}$'"),
        ["word"],
        n="sum(n)",
    )


def segment_name(name: str, word_counts: dict[str, int], total: int) -> list[str]:
    """Split ``name`` into its most likely words. An unknown word is scored as one occurrence of random letters."""
    costs = [0.0]
    starts = [0]
    log_total = math.log(total + 1)
    # Cost and start offset of the best path that ends inside an out-of-vocabulary word, which may have any length.
    best_oov = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_oov, (costs[-1] + log_total, end - 1))
        candidates = [best_oov := (cost + math.log(26), start)]
        for start in range(max(0, end - MAX_WORD_LETTERS), end):
            if count := word_counts.get(name[start:end]):
                candidates.append((costs[start] + log_total - math.log(count), start))
        cost, start = min(candidates)
        costs.append(cost)
        starts.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[starts[end] : end])
        end = starts[end]
    return words[::-1]


def _segment_host_batch(
    total: int, name_lists: pa.Array, count_lists: pa.Array
) -> pa.Array:
    segmentations = []
    for names, count_entries in zip(name_lists.to_pylist(), count_lists):
        word_counts = {
            entry["word"]: entry["n"] for entry in count_entries.as_py() or ()
        }
        segmentations.append(
            [word for name in names for word in segment_name(name, word_counts, total)]
        )
    return pa.array(segmentations, pa.list_(pa.string()))


def segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, topics: Sequence[str] = BLOCKED_TOPICS
) -> DataFrame:
    """Segment the letter sequences of each distinct ``host`` into their most likely ``words``."""
    word_counts = stage_to_disk(word_counts)
    total = word_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    min_topic_count = math.ceil((total + 1) * _TOPIC_PRIOR)
    topic_counts = hosts.sparkSession.range(1).select(
        explode(lit(list(topics)).cast("array<string>")), lit(min_topic_count)
    )
    host_names = stage_to_disk(hosts.select("host").distinct()).selectExpr(
        "host", "regexp_extract_all(host, '[a-z]+', 0) AS names"
    )
    substrings = (
        host_names.selectExpr(
            "host",
            f"explode(regexp_extract_all(host, '(?=([a-z]{{1,{MAX_WORD_LETTERS}}}))', 1)) AS tail",
        )
        .selectExpr(
            "xxhash64(host) AS host_hash",
            "explode(transform(sequence(1, length(tail)), n -> left(tail, n)))",
        )
        .toDF("host_hash", "word")
    )
    matched_words = aggregate(
        salted_join(substrings, word_counts.union(topic_counts), ["word"]),
        ["host_hash", "word"],
        n="max(n)",
    )
    lattices = aggregate(
        matched_words, ["host_hash"], counts="collect_list(struct(word, n))"
    )
    words_col = apply_arrow_udf(
        partial(_segment_host_batch, total + min_topic_count * len(topics)),
        "array<string>",
        "names",
        "counts",
    )
    return host_names.join(lattices, expr("xxhash64(host) = host_hash"), "left").select(
        "host", words_col.alias("words")
    )


def tokenize_urls(sites: DataFrame, host_words: DataFrame) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with the host's ``words`` and the combined host and path ``tokens``."""
    distinct_sites = stage_to_disk(sites.select(*_SITE_KEYS).distinct())
    tokens_expr = (
        r"concat(words, regexp_extract_all(lower(path), '\\p{L}+', 0)) AS tokens"
    )
    return salted_join(distinct_sites, host_words, ["host"]).selectExpr(
        *_SITE_KEYS, "words", tokens_expr
    )


def fit_predict_naive_bayes(examples: DataFrame, urls: DataFrame) -> DataFrame:
    """Train on ``examples`` (``tokens``, ``blocked``) and predict ``block_probability`` for each ``site`` in ``urls``.

    The model is multinomial and ignores tokens unseen in training. Smoothing adds two pseudo-counts per token, split
    in proportion to class size; an equal split would bias every rare token towards the minority class. Unless both
    classes are present, the probability is the fraction of blocked examples, or 0 if there are no examples.
    """
    class_aggs = {"blocked": "count_if(blocked)", "allowed": "count_if(NOT blocked)"}
    n_blocked, n_allowed = aggregate(examples, [], **class_aggs).first()
    if not n_blocked or not n_allowed:
        return urls.selectExpr("site", f"{float(n_blocked > 0)}D AS block_probability")
    token_counts = stage_to_disk(
        aggregate(
            examples.selectExpr("blocked", "explode(tokens) AS token"),
            ["token"],
            **class_aggs,
        )
    )
    class_totals = [
        total or 1
        for total in token_counts.selectExpr(
            *(f"sum({label})" for label in class_aggs)
        ).first()
    ]
    log_likelihoods = [
        f"ln({label} / {total}D + 2 / {sum(class_totals)}D)"
        for label, total in zip(class_aggs, class_totals)
    ]
    weights = token_counts.selectExpr(
        "token", f"{' - '.join(log_likelihoods)} AS weight"
    )
    weighted_tokens = salted_join(
        urls.selectExpr("site", "explode_outer(tokens) AS token"),
        weights,
        ["token"],
        "left",
    )
    # Sum as decimals so that the result does not depend on row order.
    log_odds = f"{literal(math.log(n_blocked / n_allowed))} + coalesce(sum(CAST(weight AS decimal(18, 9))), 0)"
    return aggregate(
        weighted_tokens, ["site"], block_probability=f"1 / (1 + exp(-({log_odds})))"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    topics: Sequence[str] = BLOCKED_TOPICS,
    labelled_urls: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by order in ``rules``. If no rule matches, a URL is
    blocked when its probability is strictly above 0.5. The model is trained on ``labelled_urls`` (``url``,
    ``blocked``). If that is None, it is trained on the pages' distinct URLs, labelled as blocked when the host's
    words include one of the ``topics``.

    A null or malformed URL has an empty host and path, and is scored with the class prior. Long URLs are not
    truncated. Duplicate rows and null IDs are processed normally, empty input gives empty output, and other columns
    are ignored.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    parsed_pages = stage_to_disk(parse_urls(pages))
    parsed_labels = (
        None
        if labelled_urls is None
        else parse_urls(labelled_urls.selectExpr("blocked AS page_id", "url"))
    )
    sites = (
        parsed_pages.select(*_SITE_KEYS)
        if parsed_labels is None
        else parsed_pages.select(*_SITE_KEYS).union(parsed_labels.select(*_SITE_KEYS))
    )
    # Use a hash as the join key to avoid copying the full URL for each of its tokens.
    site_key = expr("unhex(md5(concat(host, '#', path)))")
    urls = stage_to_disk(
        tokenize_urls(
            sites, stage_to_disk(segment_hosts(sites, word_counts, topics))
        ).withColumn("site", site_key)
    )
    if parsed_labels is None:
        examples = urls.selectExpr(
            "tokens", f"exists(words, word -> {is_in('word', topics)}) AS blocked"
        )
    else:
        site_labels = (
            parsed_labels.select(
                site_key.alias("site"), expr("boolean(page_id) AS blocked")
            )
            .dropna()
            .distinct()
        )
        examples = site_labels.join(urls, "site")
    scored_urls = fit_predict_naive_bayes(examples, urls).join(
        urls.selectExpr("site", "words AS host_words"), "site"
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    model_verdict = "IF(block_probability > 0.5, 'block', 'allow')"
    return salted_join(
        parsed_pages.withColumn("site", site_key), stage_to_disk(scored_urls), ["site"]
    ).selectExpr(
        "page_id",
        *_SITE_KEYS,
        f"string({case_when((rule.fits(), literal(rule.host + rule.path)) for rule in sorted_rules)}) AS rule",
        f"{case_when(((rule.fits(), literal(rule.verdict)) for rule in sorted_rules), model_verdict)} AS verdict",
        "host_words",
        "block_probability",
    )
