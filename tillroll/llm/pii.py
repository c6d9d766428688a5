"""Detect and redact PII by scoring high-recall candidate spans with boosted trees."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.functions.columns import unique_column_name
from tillroll.llm.boosting import BoostedTrees, fit_boosted_trees
from tillroll.llm.calibration import SigmoidCalibrator, fit_sigmoid
from tillroll.llm.documents import hash_sample, row_key
from tillroll.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_base_spans,
    features,
    generate_candidates,
)
from tillroll.llm.pii_examples import Example, generate_synthetic_examples
from tillroll.llm.spans import redact
from tillroll.llm.workers import prepare_workers

_CANDIDATES_PER_BATCH = 5000
_CALIBRATION_STRIDE = 4
_PASSAGE_CHARS = 120
_MIN_PROBABILITY = 0.3
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SPANS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"base": pa.bool_(), "chance": pa.float64()})
)


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree span classifier with its calibrator and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: SigmoidCalibrator
    thresholds: dict[str, float]


def fit_pii_model(examples: Iterable[Example], min_precision: float = 0.99) -> PiiModel:
    """Train a PII classifier for candidate spans from texts labelled with their true spans.

    A quarter of the texts is held out to calibrate the margins and to select, for each kind, the
    lowest threshold that meets `min_precision`.
    """
    feature_rows, kinds, labels, is_holdout = [], [], [], []
    for i, (text, true_spans) in enumerate(examples):
        for span in generate_candidates(text):
            feature_rows.append(features(text, span))
            kinds.append(span.kind)
            labels.append(span in true_spans)
            is_holdout.append(i % _CALIBRATION_STRIDE == 0)
    if all(is_holdout) or not any(is_holdout):
        raise ValueError("the examples hold too few candidates to learn from")
    feature_rows, kinds, labels, is_holdout = map(
        np.array, (feature_rows, kinds, labels, is_holdout)
    )

    trees = fit_boosted_trees(feature_rows[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(feature_rows[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibrator = fit_sigmoid(margins, labels)
    thresholds = {
        kind: _threshold_for_precision(
            calibrator(margins[kinds == kind]), labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibrator, thresholds)


def bootstrap_pii_model(docs: DataFrame, max_examples: int = 6000) -> PiiModel:
    """Fit a model without labelled data by injecting synthetic values into passages from `docs`.

    Up to `max_examples` passages are sampled by hash. If `docs` is empty, the model is trained on
    the synthetic values alone.
    """
    start = (
        F.pmod(row_key(), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))) + 1
    )
    passage = F.substring("text", start.cast("int"), _PASSAGE_CHARS)
    sample = hash_sample(docs.select(passage.alias("passage")), max_examples)
    passages = [passage or "" for (passage,) in sample.collect()]
    return fit_pii_model(generate_synthetic_examples(passages, max_examples))


def find_pii(docs: DataFrame, model: PiiModel, output_col: str = "pii") -> DataFrame:
    """Add or replace `output_col` with the PII spans detected in each row's full `text`.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `base` flag, and a
    calibrated probability (`chance`). Base spans are always kept. Candidates that meet their
    threshold are added in descending order of probability unless they overlap a selected span.
    Spans are sorted by start, then by kind.

    Null or empty texts have no spans. All rows and other columns are preserved, with no shuffle.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        candidate_texts = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        accepted = {row: [] for row in candidate_texts}
        for row, span, probability in _iter_accepted_candidates(candidate_texts, model):
            accepted[row].append((span, probability))
        spans_by_row = {
            row: _select_spans(text, accepted[row])
            for row, text in candidate_texts.items()
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return docs.withColumn(output_col, detect_spans("text"))


def redact_pii(
    docs: DataFrame, model: PiiModel, placeholder: str = "[PII]"
) -> DataFrame:
    """Replace the spans detected by `find_pii` with `placeholder`, keeping all rows of `docs`."""
    spans_col = unique_column_name(docs, "_pii")
    return redact(find_pii(docs, model, spans_col), F.col(spans_col), placeholder).drop(
        spans_col
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(_MIN_PROBABILITY, 1, 0.01).tolist():
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            break
    return threshold


def _iter_accepted_candidates(
    texts: dict[int, str], model: PiiModel
) -> Iterator[tuple[int, Span, float]]:
    candidates = (
        (row, span) for row, text in texts.items() for span in generate_candidates(text)
    )
    while batch := list(itertools.islice(candidates, _CANDIDATES_PER_BATCH)):
        feature_rows = np.array([features(texts[row], span) for row, span in batch])
        probabilities = model.calibration(model.trees.margins(feature_rows)).tolist()
        for (row, span), probability in zip(batch, probabilities):
            if probability >= model.thresholds[span.kind]:
                yield row, span, probability


def _select_spans(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    ranked = sorted(accepted, key=lambda pair: (-pair[1], pair[0].start, -pair[0].end))
    candidates = [(span, True, 1.0) for span in find_base_spans(text)]
    candidates += [(span, False, probability) for span, probability in ranked]
    covered, selected = np.zeros(len(text), bool), []
    for span, is_base, probability in candidates:
        if is_base or not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append((*span, is_base, probability))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))
