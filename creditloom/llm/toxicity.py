"""Toxicity scoring on deobfuscated text.

Texts are deobfuscated before both training and scoring, so ``1d10t`` and ``i d i o t`` are treated as the original
word. The score comes from a logistic regression over word and word-prefix features. Its weights are sparse and
non-negative, so benign words neither accumulate into a high score nor offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull, when

from creditloom.llm.deobfuscation import CharacterModel
from creditloom.llm.learning import (
    SparseRows,
    fit_cumulative_link,
    sigmoid,
    build_training_sample,
)
from creditloom.llm.texts import (
    ALPHANUMERIC_CLASSES,
    byte_view,
    iter_text_chunks,
    list_array,
    splitmix64,
    map_text_chunks,
    tokenize_texts,
    text_bytes,
)
from creditloom.operators.grouping import aggregate
from creditloom.operators.lineage import stage_to_disk

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 << 20
MAX_SELECTED_FEATURES = 10_000

_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# A feature is selected only if its toxic rate is at least this many standard deviations above the base rate.
_MIN_Z_SCORE = 3.0
# Each feature's L1 penalty is this value divided by its squared z-score, so weak features drop first (adaptive lasso).
_REGULARIZATION_STRENGTH = 40.0
# Sample weight that each toxic text splits among the synthetic single-feature examples for its features.
_SINGLE_FEATURE_WEIGHT = 0.1
_NUM_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        characters: The character model used for deobfuscation.
        cues: The sorted hashes of the selected features.
        weights: The weight of each selected feature.
        intercept: The log-odds for a text with none of the selected features.
    """

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(
    texts: pa.Array, allowlist: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature hash) pairs for each distinct word in a text and for that word's prefixes."""
    tokens = tokenize_texts(texts, ALPHANUMERIC_CLASSES)
    data, offsets = byte_view(tokens.vocabulary)
    prefixes = np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=(1,))[
        offsets[:-1]
    ]
    features = np.stack(
        [
            tokens.vocabulary_hashes(),
            *(splitmix64(prefixes >> 8 * (8 - n)) for n in _PREFIX_LENGTHS),
        ],
        axis=1,
    )
    features = features.view(np.int64)
    is_valid = np.diff(offsets)[:, None] > (0, *_PREFIX_LENGTHS)
    if allowlist is not None:
        is_valid &= (
            pc.is_in(pa.array(features.ravel()), pa.array(allowlist))
            .to_numpy(False)
            .reshape(features.shape)
        )
    has_features = is_valid.any(axis=1)[tokens.ids]
    pair_keys = np.sort(
        tokens.owners()[has_features].astype(np.int64) << 32 | tokens.ids[has_features]
    )
    rows, token_ids = np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], 1 << 32)
    pair_idx, feature_types = np.nonzero(is_valid[token_ids])
    return rows[pair_idx], features[token_ids[pair_idx], feature_types]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic counts of each feature per chunk. A prefix counts once per distinct word in a text."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk in iter_text_chunks(batch["text"]):
            rows, features = _features(chunk)
            unique_features, feature_idx, counts = np.unique(
                features, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(feature_idx, labels[rows]).astype(np.int64)
            yield pa.record_batch(
                {"cue": unique_features, "n": counts, "n_toxic": n_toxic}
            )
            labels = labels[len(chunk) :]


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and z-scores of up to ``MAX_SELECTED_FEATURES`` features strongly associated with toxicity."""
    prior = sample.selectExpr("(coalesce(sum(label), 0) + 1) / (count(*) + 2)").first()[
        0
    ]
    texts = sample.select("label", text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_features, "cue bigint, n bigint, n_toxic bigint"
    )
    counts = aggregate(partial_counts, ["cue"], n="sum(n)", n_toxic="sum(n_toxic)")
    candidates = counts.filter(
        f"n_toxic >= 2 AND n_toxic / n >= {prior + (1 - prior) / 3}D"
    )
    scored = candidates.selectExpr(
        "cue",
        f"(n_toxic - n * {prior}D) / sqrt(n * {prior * (1 - prior)}D) AS deviations",
    )
    selected = (
        scored.filter(f"deviations >= {_MIN_Z_SCORE}")
        .orderBy(desc("deviations"), "cue")
        .limit(MAX_SELECTED_FEATURES)
    )
    return tuple(
        column.to_numpy() for column in selected.toArrow().sort_by("cue").columns
    )


def _fit_weights(
    rows: np.ndarray, cues: np.ndarray, labels: np.ndarray, z_scores: np.ndarray
) -> tuple:
    """Fit the weights and intercept from pairs of text indices (``rows``) and feature indices (``cues``).

    Insults tend to co-occur, so a plain fit could rely on a few and miss the others when they appear alone. Each
    feature therefore gets a synthetic toxic example containing only that feature, weighted by its share of the toxic
    texts.
    """
    feature_idx = np.arange(len(z_scores))
    shares = labels[rows] / np.bincount(rows)[rows]
    sample_weights = np.r_[
        np.ones(len(labels)),
        _SINGLE_FEATURE_WEIGHT * np.bincount(cues, shares, len(feature_idx)),
    ]
    rows = np.r_[rows, len(labels) + feature_idx]
    cues = np.r_[cues, feature_idx]
    labels = np.r_[labels, np.ones_like(feature_idx)]
    features = SparseRows(len(labels), rows, cues, np.ones(len(rows)))
    weights, (threshold,) = fit_cumulative_link(
        features,
        labels,
        2,
        _REGULARIZATION_STRENGTH / z_scores**2,
        _NUM_ITERATIONS,
        sparse_positive=True,
        counts=sample_weights,
    )
    return weights, -threshold


def _match_features(cues: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) pairs, sorted so that sums don't depend on the other texts in the chunk."""
    rows, features = _features(texts, cues)
    return np.divmod(np.sort(rows << 32 | np.searchsorted(cues, features)), 1 << 32)


def _build_feature_lists(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, feature_idx = _match_features(cues, texts)
    return list_array(feature_idx, np.searchsorted(rows, np.arange(len(texts) + 1)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The classifier is trained on at most ``max_rows`` labelled documents and ``max_bytes`` of text, sampled by a hash
    of their id. Other label values and labels with no matching document are ignored. Duplicate texts count once and
    are labelled toxic if any copy is. If there are no toxic examples, the model scores nothing as toxic.
    """
    char_model = CharacterModel.fit(docs)
    labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    deobfuscated = deobfuscate_texts(
        build_training_sample(docs, labels, max_rows, max_bytes), char_model
    )
    sample = stage_to_disk(
        aggregate(deobfuscated, ["text"], doc_id="min(doc_id)", label="max(label)")
    )
    features, z_scores = _select_features(sample)

    featurized = sample.select(
        "doc_id",
        "label",
        map_text_chunks(partial(_build_feature_lists, features), "array<int>").alias(
            "cues"
        ),
    )
    table = featurized.toArrow().sort_by("doc_id")
    feature_lists = table["cues"].combine_chunks()
    is_toxic = table["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(char_model, features, np.zeros(0), -np.inf)
    rows = feature_lists.value_parent_indices().to_numpy()
    feature_idx = feature_lists.flatten().to_numpy()
    return ToxicityModel(
        char_model, features, *_fit_weights(rows, feature_idx, is_toxic, z_scores)
    )


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Lowercase and deobfuscate the ``text`` column, preserving nulls and all other columns."""
    deobfuscated = map_text_chunks(
        lambda texts: pc.binary_slice(char_model.restore(texts), 0, -1), "binary"
    ).cast("string")
    return docs.withColumn("text", when(isnotnull("text"), deobfuscated))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, feature_idx = _match_features(model.cues, model.characters.restore(texts))
    return pa.array(
        sigmoid(
            model.intercept + np.bincount(rows, model.weights[feature_idx], len(texts))
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its deobfuscated text.

    Null and empty texts get the minimum score, like any text with no selected features. Long texts are not truncated.
    Duplicate rows and null ids are scored normally. Empty input gives empty output, and other columns are ignored.
    """
    return docs.select(
        "doc_id", map_text_chunks(partial(_score_texts, model), "double").alias("score")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs``, with all their columns, that score strictly below ``threshold``."""
    return docs.filter(
        map_text_chunks(partial(_score_texts, model), "double") < threshold
    )
