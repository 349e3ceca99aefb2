"""Grade toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

All grades share one weight per word, so each text has a single latent severity score, which ordered
thresholds map to a grade. Grade 0 is non-toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.characters import CharBuffer
from starcast.llm.linear import (
    CumulativeLogit,
    Sample,
    SampleBounds,
    SparseRows,
    draw_sample,
    fit_cumulative_logit,
)
from starcast.llm.tasks import map_texts, slice_batches, repartition_if_small
from starcast.operators.batches import Columns, ship_library

MAX_GRADE = 9
L1_PENALTY = 0.5

# A text is toxic if P(grade > 0) exceeds this threshold.
TOXICITY_THRESHOLD = 0.5


def word_counts(texts: Sequence[str]) -> SparseRows:
    """Return saturating term frequencies of case-folded words.

    Counts are not normalized by text length, so padding a text cannot dilute abusive words.
    """
    words = CharBuffer.of(texts).folded().words()
    counts = SparseRows.counting(len(texts), words.owners, words.hashes)
    return replace(counts, values=(2 - 1 / counts.values).astype(np.float32))


def _fit_grades(sample: Sample, grades: np.ndarray, n_grades: int) -> CumulativeLogit:
    return fit_cumulative_logit(
        sample, np.eye(n_grades)[grades.astype(int)], L1_PENALTY
    )


def fit_severity(
    docs: DataFrame, grades: DataFrame, bounds: SampleBounds = SampleBounds()
) -> CumulativeLogit:
    """Fit a severity model to ``(doc_id, grade)`` labels, on a sample limited by ``bounds``.

    Grades that are null or outside 0 to 9 are ignored. If no valid grades remain, the model
    classifies every text as non-toxic.
    """
    valid_grades = grades.where(F.col("grade").between(0, MAX_GRADE))
    labels = valid_grades.select(
        "doc_id", F.floor("grade").cast("double").alias("label")
    )
    sample = draw_sample(docs, labels, word_counts, bounds)
    return _fit_grades(sample, sample.labels, int(sample.labels.max(initial=1)) + 1)


def fit_severity_from_flags(
    docs: DataFrame,
    flags: DataFrame,
    n_grades: int = 4,
    bounds: SampleBounds = SampleBounds(),
) -> CumulativeLogit:
    """Fit a severity model to binary ``(doc_id, toxic)`` labels, on a sample limited by ``bounds``.

    Unflagged texts get grade 0. A binary model first learns the abusive words; flagged texts are
    then ranked by its margin and binned into equal-frequency grades starting at 1. Null flags are
    ignored. If no text is flagged, the model classifies every text as non-toxic.
    """
    labels = flags.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("double").alias("label")
    )
    sample = draw_sample(docs, labels, word_counts, bounds)
    is_flagged = sample.labels > 0
    margins = _fit_grades(sample, is_flagged, 2).margins(sample.matrix)[is_flagged]
    grades = np.zeros(len(is_flagged), int)
    ranks = np.searchsorted(np.sort(margins), margins)
    grades[is_flagged] = 1 + ranks * (n_grades - 1) // max(1, len(ranks))
    return _fit_grades(sample, grades, n_grades)


def score_severity(docs: DataFrame, model: CumulativeLogit) -> DataFrame:
    """Score every document in one pass, with no shuffle except to repartition a small input.

    Returns ``doc_id``, ``expected_severity`` (the mean grade), ``grade`` (the median grade),
    ``toxic_probability`` (of any grade above 0) and ``toxic``. A null or empty text is scored like
    a text with no known words, and duplicate rows get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        exceedance = broadcast_model.value.exceedance(word_counts(texts.to_pylist()))
        toxic_probs = exceedance[:, 0]
        return [
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1),
            toxic_probs,
            toxic_probs > TOXICITY_THRESHOLD,
        ]

    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return map_texts(docs, score_texts, schema)


def drop_toxic(docs: DataFrame, model: CumulativeLogit) -> DataFrame:
    """Return the documents that ``score_severity`` classifies as non-toxic, keeping all columns."""
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic_probability(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            slices = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
            scores = [
                broadcast_model.value.exceedance(word_counts(batch["text"].to_pylist()))
                for batch in slices
            ]
            yield pa.array(np.concatenate(scores)[:, 0])

    docs_with_id = repartition_if_small(docs.where(F.col("doc_id").isNotNull()))
    # Mark the UDF nondeterministic so the filter is not pushed below the repartition of a small table.
    return docs_with_id.where(
        toxic_probability.asNondeterministic()("text") <= TOXICITY_THRESHOLD
    )
