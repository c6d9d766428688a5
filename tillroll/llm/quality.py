"""A document quality classifier: a support vector machine over naive Bayes features.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with the solver of Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).

Each text is represented as a set of hashed n-grams: word unigrams and bigrams, and n-grams of up to
four word shapes. `Hello,` has the shape `Aa,`, and a word that repeats the previous word gets a
special shape. Shapes let patterns such as all caps, markup and repetition generalise to words that
do not appear in the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import unique_column_name
from tillroll.llm import arrays
from tillroll.llm.calibration import SigmoidCalibrator, fit_sigmoid
from tillroll.llm.documents import hash_sample, row_key
from tillroll.llm.workers import prepare_workers

MIN_SCORE = 0.3

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_WORD_ORDER, _SHAPE_ORDER = 2, 4
_WORD_SHAPES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "9"}
_FOLDS = 3
_MIN_CALIBRATION_ROWS = 10
_MAX_EPOCHS, _TOLERANCE = 30, 0.1


@dataclass(frozen=True)
class QualityModel:
    """A calibrated linear model with one weight per n-gram bucket, scaled by its log-count ratio."""

    weights: np.ndarray
    bias: float
    calibration: SigmoidCalibrator = SigmoidCalibrator(slope=2.0)

    def margins(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[row].sum() for row in ngrams]) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 10_000,
    cost: float = 0.01,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train a quality classifier on the texts of `docs` and `labels` (`doc_id`, `quality` 0 or 1).

    At most `max_training_rows` labelled documents are used, sampled by hash. `cost` trades off
    hinge loss against regularisation, and `smoothing` is added to each n-gram's class counts.
    Scores are calibrated on cross-validated margins.

    Labels that are null, have no id or conflict are ignored, and repeated labels are deduplicated.
    With no labels, every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    sampled_labels = hash_sample(valid_labels, max_training_rows)

    @F.arrow_udf("array<int>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(ngram_buckets, texts)

    # Limit again after the join, since duplicate document ids could exceed `max_training_rows`.
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            row_key().alias("key"), "quality", extract_ngrams("text").alias("ngrams")
        )
        .orderBy("key")
        .limit(max_training_rows)
        .toArrow()
    )
    ngrams = [row for chunk in sample["ngrams"].chunks for row in _rows(chunk)]
    is_positive = sample["quality"].to_numpy() == 1
    model = fit_machine(ngrams, is_positive, cost, smoothing)
    if min(is_positive.sum(), (~is_positive).sum()) < _MIN_CALIBRATION_ROWS:
        return model

    margins = np.empty(len(ngrams))
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(np.arange(len(ngrams)) % _FOLDS != fold)
        fold_model = fit_machine(
            [ngrams[i] for i in train_idx], is_positive[train_idx], cost, smoothing
        )
        margins[fold::_FOLDS] = fold_model.margins(ngrams[fold::_FOLDS])
    return QualityModel(model.weights, model.bias, fit_sigmoid(margins, is_positive))


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column `name` with the probability that the full `text` is high quality.

    The score depends only on the text. A null or empty text has no n-grams and is scored from the
    model's bias alone. All rows and other columns are preserved, and no shuffle is needed.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_slice(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        return pa.array(
            local_model.calibration(local_model.margins(_rows(ngram_buckets(texts))))
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(score_slice, texts)

    return docs.withColumn(name, score("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def ngram_buckets(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct hash buckets of each text's n-grams."""
    words = arrays.split_words(texts)
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    # Invert the hash bits so that the shape `a` and the word `a` are different features.
    shape_hashes = ~arrays.hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = arrays.hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shape_hashes[1:][is_repeat] = 1

    row_prefixes = words.owners << _BUCKET_BITS
    key_chunks = []
    for unigram_hashes, order in (word_hashes, _WORD_ORDER), (
        shape_hashes,
        _SHAPE_ORDER,
    ):
        hashes = unigram_hashes
        for shift in range(order):
            if shift:
                hashes = arrays.extend_hashes(hashes[:-1], unigram_hashes[shift:])
            packed_keys = row_prefixes[shift:] | (
                hashes.view(np.int64) & (_BUCKETS - 1)
            )
            key_chunks.append(
                packed_keys[row_prefixes[shift:] == row_prefixes[: len(hashes)]]
            )
    packed_keys = np.concatenate(key_chunks)
    packed_keys.sort()
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    offsets = arrays.row_indices_to_offsets(packed_keys >> _BUCKET_BITS, len(texts))
    return arrays.to_list_array(
        (packed_keys & (_BUCKETS - 1)).astype(np.int32), offsets
    )


def log_count_ratios(
    ngrams: Sequence[np.ndarray], is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in positive vs. negative texts."""
    counts = np.zeros((2, _BUCKETS))
    for row, label in zip(ngrams, is_positive):
        counts[int(label)][row] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    negative_freqs, positive_freqs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_BUCKETS)
    ratios[seen] = np.log(positive_freqs / negative_freqs)
    return ratios


def fit_machine(
    ngrams: Sequence[np.ndarray], is_positive: np.ndarray, cost: float, smoothing: float
) -> QualityModel:
    """Fit a linear SVM with hinge loss by dual coordinate descent.

    Features are binary indicators scaled by log-count ratios. Weights are stored premultiplied by
    the ratios, so a margin is a plain sum over a text's buckets and updates use the squared ratios.
    The bias is the weight of a constant feature.
    """
    squared_ratios = log_count_ratios(ngrams, is_positive, smoothing) ** 2
    hessian_diag = [squared_ratios[row].sum() + 1 for row in ngrams]
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    weights = np.zeros(_BUCKETS)
    bias = 0.0
    duals = [0.0] * len(ngrams)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(ngrams)).tolist():
            row = ngrams[i]
            gradient = signs[i] * (weights.take(row).sum() + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[row] += step * squared_ratios[row]
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return QualityModel(weights, float(bias))


def _rows(buckets: pa.ListArray) -> list[np.ndarray]:
    values, offsets = arrays.flatten_list_array(buckets)
    return np.split(values.to_numpy(), offsets[1:])[:-1]
