"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No text is assumed to be negative. The negative risk is instead estimated as the risk on the
unlabelled texts minus the contribution of the positives among them. That estimate is constrained to
be non-negative, as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Features are binary indicators for words and word prefixes, and all weights are non-negative,
so padding an insult with any amount of benign text cannot lower its score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.blocks import (
    TokenizedBlock,
    distinct,
    hash_strings,
    mix64,
    split_words,
    iter_text_blocks,
)
from cabcarbon.llm.frames import filter_by_ids
from cabcarbon.sources.scratch import materialize

THRESHOLD = 0.3
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
OTHER_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"

# A block's features use over 30x the memory of its text.
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, model size limit and training hyperparameters.

    The classifier is fitted on a seeded sample of at most ``max_positives`` and ``max_unlabelled``
    distinct texts. Training stores at most ``max_features`` feature indices per text. A feature is
    selected only if it is more frequent in labelled positives than in the other texts, with a
    likelihood-ratio statistic of at least ``least_evidence``.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    max_features: int = 2_048
    least_evidence: float = 10.0
    steps: int = 400
    step_size: float = 0.1
    shrinkage: float = 0.003
    seed: int = 0


def _extract_features(texts: pa.Array) -> tuple[TokenizedBlock, np.ndarray]:
    """Return the tokenized block and one row of feature hashes per distinct token."""
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    cleaned_texts = pa.array(
        [text.translate(PUNCTUATION_TO_SPACE) for text in raw_texts], pa.large_binary()
    )
    tokens = split_words(cleaned_texts.view(pa.large_string()))
    normalized_vocab = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), OTHER_PUNCTUATION)
    hashes = [mix64(hash_strings(normalized_vocab))]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            normalized_vocab, 0, length
        ).dictionary_encode()
        hashes.append(hash_strings(prefixes.dictionary)[prefixes.indices.to_numpy()])
    return tokens, np.stack(hashes, axis=1).view(np.int64)


def _find_present_features(
    tokens: TokenizedBlock, hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs for the ``features`` in each text."""
    feature_indices = (
        pd.Index(features).get_indexer(hashes.ravel()).reshape(hashes.shape)
    )
    has_feature = (feature_indices >= 0).any(axis=1)[tokens.codes]
    row_token_pairs = distinct(
        tokens.owners()[has_feature] << 32 | tokens.codes[has_feature]
    )
    token_features = feature_indices[row_token_pairs & 0xFFFFFFFF]
    row_feature_pairs = distinct(
        ((row_token_pairs >> 32 << 32)[:, None] | token_features)[token_features >= 0]
    )
    return row_feature_pairs >> 32, row_feature_pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ToxicityModel(NamedTuple):
    """A logistic model defined by feature hashes, their weights and a bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score_of(self, text: Column) -> Column:
        """Score text from 0 to 1 without truncation. Null and empty texts get the minimum score."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            logits = []
            for block in iter_text_blocks(
                [pa.record_batch({"text": texts})], BLOCK_BYTES
            ):
                row_indices, feature_indices = _find_present_features(
                    *_extract_features(block["text"]), self.features
                )
                logits.append(
                    self.bias
                    + np.bincount(
                        row_indices, self.weights[feature_indices], block.num_rows
                    )
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return predict_toxicity(F.make_valid_utf8(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and toxicity ``score`` of each row.

        Duplicate rows and rows with a null id are all scored. Other columns are ignored, and empty
        input returns an empty DataFrame.
        """
        return docs.select("doc_id", self.score_of(F.col("text")).alias("score"))


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "text")


def _sample(docs: DataFrame, max_texts: int, seed: int) -> DataFrame:
    """Sample the texts with the ``max_texts`` lowest distinct hashes, keeping duplicates."""
    sample_hash = _sampling_hash(seed)
    lowest_hashes = (
        docs.select(sample_hash.alias("lot")).distinct().orderBy("lot").limit(max_texts)
    )
    cutoff = lowest_hashes.agg(F.max("lot")).first()[0]
    return docs.where(sample_hash <= F.lit(cutoff)).selectExpr(
        "make_valid_utf8(text) AS text"
    )


def _select_features(
    sample: DataFrame, num_positives: int, num_unlabelled: int, config: TrainingConfig
) -> np.ndarray:
    """Return the hashes of the features most significantly overrepresented in labelled positives.

    The unlabelled texts include toxic ones, and the more they include, the closer a toxic term's
    frequencies in the two groups become. Features are therefore ranked by the likelihood-ratio
    (G-test) statistic rather than by the ratio of their frequencies.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            tokens, hashes = _extract_features(block["text"])
            features = distinct(hashes)
            row_indices, feature_indices = _find_present_features(
                tokens, hashes, features
            )
            is_positive = block["positive"].to_numpy(zero_copy_only=False)[row_indices]
            counts = [
                np.bincount(feature_indices[mask], minlength=len(features))
                for mask in (is_positive, ~is_positive)
            ]
            yield pa.record_batch([features, *counts], ["feature", "toxic", "other"])

    toxic_count = F.col("toxic")
    other_count = F.col("other")
    pooled_rate = (toxic_count + other_count) / (num_positives + num_unlabelled)
    g_statistic = 2 * (
        toxic_count * F.ln(toxic_count / num_positives / pooled_rate)
        + F.coalesce(
            other_count * F.ln(other_count / num_unlabelled / pooled_rate), F.lit(0.0)
        )
    )
    top_features = (
        sample.mapInArrow(count_features, "feature long, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(toxic_count / num_positives > other_count / num_unlabelled)
        .where(g_statistic >= config.least_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _count_feature_sets(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Count the sampled texts by feature set and positive/unlabelled membership."""
    flag_columns = ["positive", "unlabelled"]

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            row_indices, feature_indices = _find_present_features(
                *_extract_features(block["text"]), features
            )
            offsets = np.searchsorted(row_indices, np.arange(block.num_rows + 1))
            feature_lists = pa.ListArray.from_arrays(
                offsets, feature_indices.astype(np.int32)
            )
            yield pa.record_batch(
                {name: block[name] for name in flag_columns} | {"held": feature_lists}
            )

    schema = "positive boolean, unlabelled boolean, held array<int>"
    feature_sets = sample.mapInArrow(list_features, schema)
    return (
        feature_sets.groupBy(*flag_columns, "held")
        .count()
        .orderBy(*flag_columns, "held")
        .toArrow()
    )


def risk_gradients(
    logits: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with respect to each logit.

    The loss is the squared error of the scores. It is bounded, as the estimator requires, and is
    minimized by calibrated probabilities. ``positive_weights`` and ``unlabelled_weights`` are each
    example's normalized weight in the two samples. If the estimated negative-class risk drops below
    zero, the model has overfitted, and the returned gradient pushes that risk back up instead.
    """
    negative_weights = unlabelled_weights - prior * positive_weights
    scores = _sigmoid(logits)
    gradient_scale = 2 * scores * (1 - scores)
    if negative_weights @ scores**2 < 0:
        return -negative_weights * scores * gradient_scale
    return (
        negative_weights * scores - prior * positive_weights * (1 - scores)
    ) * gradient_scale


def _minimize_risk(
    feature_sets: pa.Table, num_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Run projected Adam with learning rate decay and return the weights followed by the bias.

    L2 regularization spreads weight across co-occurring toxic terms, so each one also raises the
    score when it appears alone.
    """
    feature_lists = feature_sets["held"].combine_chunks()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    counts = feature_sets["count"].to_numpy()
    is_positive = feature_sets["positive"].to_numpy()
    masks = is_positive, feature_sets["unlabelled"].to_numpy()
    positive_weights, unlabelled_weights = (
        counts * mask / counts[mask].sum() for mask in masks
    )
    l2_penalty = config.shrinkage * prior / counts[is_positive].sum()

    params = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        logits = params[-1] + np.bincount(
            row_indices, params[feature_indices], len(counts)
        )
        logit_grads = risk_gradients(
            logits, positive_weights, unlabelled_weights, prior
        )
        gradient = np.append(
            np.bincount(feature_indices, logit_grads[row_indices], num_features),
            logit_grads.sum(),
        )
        gradient[:-1] += l2_penalty * params[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= config.step_size * (1 - step / config.steps) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on positive and unlabelled texts, where ``prior`` is the toxic fraction of the latter.

    Texts are deduplicated. If none or all of them are labelled positive, or the prior is 0 or 1,
    there are no classes to separate, and the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1")
    positive_sample = _sample(positives, config.max_positives, config.seed)
    unlabelled_sample = _sample(unlabelled, config.max_unlabelled, config.seed)
    combined = positive_sample.selectExpr("text", "true AS positive").union(
        unlabelled_sample.selectExpr("text", "false")
    )
    flag_aggs = F.max("positive").alias("positive"), F.max(~F.col("positive")).alias(
        "unlabelled"
    )
    sample = materialize(combined.groupBy("text").agg(*flag_aggs), "toxicity-sample")
    class_counts = dict(sample.groupBy("positive").count().collect())
    if len(class_counts) < 2 or prior in (0, 1):
        with np.errstate(divide="ignore"):
            logit = np.log(prior) - np.log1p(-prior)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(logit))
    features = _select_features(sample, class_counts[True], class_counts[False], config)
    *weights, bias = _minimize_risk(
        _count_feature_sets(sample, features), len(features), prior, config
    )
    is_nonzero = np.array(weights) > 0
    return ToxicityModel(
        features[is_nonzero], np.array(weights)[is_nonzero], float(bias)
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit with all ``docs`` as the unlabelled set and those labelled ``toxic`` = 1 as positives.

    Labels of 0 are used only to estimate the prior. Null labels and labels with no matching
    document are ignored. With no labels, the prior is 0.
    """
    is_toxic = F.col("toxic") == 1
    labelled = materialize(
        docs.select("doc_id", _sampling_hash(config.seed).alias("lot"))
        .join(labels.select("doc_id", "toxic"), "doc_id")
        .groupBy("lot")
        .agg(
            F.max(is_toxic.cast("int")).alias("toxic"), F.min("doc_id").alias("doc_id")
        ),
        "labelled",
    )
    prior = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    # Sample the positives by id to avoid a join that would shuffle all texts.
    positive_ids = labelled.where(is_toxic).orderBy("lot").limit(config.max_positives)
    return fit_toxicity(filter_by_ids(docs, positive_ids), docs, prior, config)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``. Rows are scored independently, without a shuffle."""
    return docs.where(model.score_of(F.col("text")) < threshold)
