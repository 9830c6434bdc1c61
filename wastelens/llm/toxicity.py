"""Severity of toxic language by cumulative-link ordinal regression.

A text's score is a weighted sum of the words in it. Ordered thresholds cut the scores
into grades, and all share the weights: P(grade > k) = 1 / (1 + exp(threshold k - score)).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.common import id_and_text, output_schema, plain_words, split_words, text_blocks
from wastelens.llm.tokens import share

# Labelled texts that the model is fitted on, at most; chosen by the hash of their id.
TRAINING_ROWS = 20_000
# Words in fewer training texts get no weight.
MIN_TEXTS = 3
ROUNDS = 300
L1 = 5e-5
# Squared slope that a word starts with: rare words, whose slopes are small, learn slowly.
DAMPING = 1e-5


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass(frozen=True)
class SeverityModel:
    """`words` with their `weights`, and the ascending `thresholds` between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grades(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade for each score."""
        over = _sigmoid(scores[:, None] - self.thresholds)
        edges = np.hstack([np.ones((len(scores), 1)), over, np.zeros((len(scores), 1))])
        return edges[:, :-1] - edges[:, 1:]


def fit(texts: pa.ListArray, grades: np.ndarray) -> SeverityModel:
    """Fit on the distinct words of texts with grades 0, 1, ...; unused words get no weight.

    Without texts, or with one grade only, nothing is learnt: every text gets grade 0.
    """
    top = int(max(grades, default=0))
    if not len(texts) or len(set(grades.tolist())) < 2:
        return SeverityModel(np.empty(0, object), np.empty(0), np.array([30.0]))
    flat = texts.flatten().dictionary_encode()
    column, row = flat.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy())
    texts_with = np.bincount(column, minlength=len(flat.dictionary))
    common = texts_with >= MIN_TEXTS
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    words = flat.dictionary.filter(pa.array(common)).to_numpy(zero_copy_only=False)
    shares = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(len(words)), np.sort(np.log(1 / shares - 1))
    squares, threshold_squares = np.full(len(words), DAMPING), np.full(top, DAMPING)
    for _ in range(ROUNDS):
        scores = np.bincount(row, weights[column], len(texts))
        over = _sigmoid(scores[:, None] - thresholds)
        edges = np.hstack([np.ones((len(texts), 1)), over, np.zeros((len(texts), 1))])
        at = np.arange(len(texts))
        above, below = edges[at, grades + 1], edges[at, grades]
        # Slopes of the log likelihood by score and by threshold.
        by_score = 1 - below - above
        chance = np.maximum(below - above, 1e-12)
        slopes = np.zeros(top + 2)
        np.add.at(slopes, grades + 1, above * (1 - above) / chance)
        np.add.at(slopes, grades, -below * (1 - below) / chance)
        gradient = np.bincount(column, by_score[row], len(words)) / len(texts)
        squares += gradient**2
        rate = 0.3 / np.sqrt(squares)
        weights += rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * L1, 0)
        gradient = slopes[1:-1] / len(texts)
        threshold_squares += gradient**2
        thresholds = np.sort(thresholds + 0.3 * gradient / np.sqrt(threshold_squares))
    used = weights != 0
    return SeverityModel(words[used], weights[used], thresholds)


def train(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    max_rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit on up to `max_rows` labelled texts; rows without an id or a grade teach nothing."""
    graded = labels.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")).dropna()
    chosen = graded.orderBy(F.xxhash64("id"), "id", "grade").limit(max_rows)
    texts = id_and_text(docs, id_column, text_column).join(F.broadcast(chosen), "id")

    def distinct_words(batches):
        for block in text_blocks(batches):
            words, codes, sizes = split_words(plain_words(block.column("text")))
            pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(1, len(words)) + codes)
            offsets = np.searchsorted(pairs, np.arange(len(sizes) + 1) * max(1, len(words)))
            found = pa.ListArray.from_arrays(offsets.astype(np.int32), words.take(pa.array(pairs % max(1, len(words)))))
            yield pa.RecordBatch.from_arrays([found, block.column("grade")], ["words", "grade"])

    rows = texts.select("text", "grade").mapInArrow(distinct_words, "words array<string>, grade int").toArrow()
    grades = rows["grade"].to_numpy().astype(np.int64)
    return fit(pa.concat_arrays(rows["words"].chunks) if len(rows) else pa.array([], pa.list_(pa.string())), grades)


def predict(
    docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """id, severity (the expected grade), grade (the most likely one) and toxic (likely above 0).

    Texts are read whole; null and empty ones have no words, which the thresholds decide on.
    """
    shared = share(docs.sparkSession, model)

    def score(batches):
        model = shared.value
        known = pa.array(model.words, pa.string())
        for block in text_blocks(batches):
            words, codes, sizes = split_words(plain_words(block.column("text")))
            at = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()[codes]
            text = np.repeat(np.arange(len(sizes)), sizes)[at >= 0]
            # Each word counts once a text.
            pairs = np.unique(text * max(1, len(known)) + at[at >= 0])
            text, at = pairs // max(1, len(known)), pairs % max(1, len(known))
            chances = model.grades(np.bincount(text, model.weights[at], len(sizes)))
            columns = [chances @ np.arange(chances.shape[1]), chances.argmax(axis=1).astype(np.int32), chances[:, 0] < 0.5]
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, columns)], schema.names)

    schema = output_schema(docs, id_column, "severity double, grade int, toxic boolean")
    return id_and_text(docs, id_column, text_column).mapInArrow(score, schema)
