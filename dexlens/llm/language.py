"""Language identification with a presence kernel over blended byte n-grams.

Two texts are alike by the share of n-grams (one to three bytes) that both contain.  A few
landmark texts span the kernel's feature space (Nyström); kernel ridge regression in that space
gives one score per language.  The kernel is linear in a text's normalised presence vector, so
the fitted model folds into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BATCH = 256
LETTER = regex.compile(r"\p{L}")
#: Codes of one-, two- and three-byte n-grams lie behind one another.
OFFSETS = (0, 1 << 8, (1 << 8) + (1 << 16))
CODES = OFFSETS[2] + (1 << 24)
#: ASCII bytes other than letters count as a space, so that digits and marks tell nothing.
FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.int32)


@dataclass
class LanguageModel:
    """``grams``: the n-gram codes in use; ``weights``: one row per n-gram, one column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def gram_codes(text: str) -> np.ndarray:
    """The codes of all n-grams of a text in lower case, repeats included."""
    one = FOLD[np.frombuffer(text.lower().encode(), dtype=np.uint8)]
    two = one[:-1] << 8 | one[1:]
    three = two[:-1] << 8 | one[2:]
    return np.concatenate([one, two + OFFSETS[1], three + OFFSETS[2]])


def training_rows(docs: DataFrame, id_column: str, text: str, label: str, per_language: int) -> DataFrame:
    """``lang`` and the distinct n-grams of up to ``per_language`` labelled texts of each language.

    The texts are picked by a hash of their id, without reading the text column for the others.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    picked = labelled.select(F.col(label).alias("lang"), F.col(id_column).alias("id")).withColumn("n", F.row_number().over(order))
    picked = picked.where(F.col("n") <= per_language).select(F.col("id").alias("picked_id")).distinct()

    @F.pandas_udf("binary")
    def distinct_grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(gram_codes(t)).astype("<i4").tobytes())

    chosen = labelled.join(F.broadcast(picked), F.col(id_column) == F.col("picked_id"), "left_semi")
    return chosen.select(F.col(id_column).alias("id"), F.col(label).alias("lang"), distinct_grams(F.col(text)).alias("grams"))


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    per_language: int = 200,
    landmarks_per_language: int = 40,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language, whole texts each.

    Rows without a label or text teach nothing; without any labelled row the model knows no
    language.
    """
    rows = training_rows(docs, id_column, text, label, per_language).toPandas().sort_values(["lang", "id"])
    if rows.empty:
        return LanguageModel([], np.zeros(0, dtype=np.int64), np.zeros((0, 0), dtype=np.float32))
    texts = [np.frombuffer(g, dtype="<i4") for g in rows["grams"]]
    languages = sorted(rows["lang"].unique())
    is_landmark = rows.groupby("lang").cumcount().to_numpy() < landmarks_per_language
    grams = np.unique(np.concatenate([t for t, chosen in zip(texts, is_landmark) if chosen]))

    def presence(part: list[np.ndarray]) -> np.ndarray:
        matrix = np.zeros((len(part), len(grams)), dtype=np.float32)
        for row, codes in zip(matrix, part):
            row[np.searchsorted(grams, codes[np.isin(codes, grams, assume_unique=True)])] = 1
        return matrix / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))

    landmarks = presence([t for t, chosen in zip(texts, is_landmark) if chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    used = values > values[-1] * 1e-6
    to_features = vectors[:, used] / np.sqrt(values[used])
    features = np.concatenate(
        [presence(texts[i : i + BATCH]) @ landmarks.T @ to_features for i in range(0, len(texts), BATCH)]
    )
    targets = (rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)).astype(np.float64)
    gram_matrix = features.T @ features + ridge * np.eye(features.shape[1])
    weights = landmarks.T @ (to_features @ np.linalg.solve(gram_matrix, features.T @ targets))
    return LanguageModel(languages, grams.astype(np.int64), weights.astype(np.float32))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    Null texts and texts without a letter are ``und`` with score 0.  Whole texts are read.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place = np.zeros(CODES, dtype=np.int32)
        place[model.grams] = np.arange(1, len(model.grams) + 1)
        weights = np.vstack([np.zeros((1, model.weights.shape[1]), dtype=np.float32), model.weights])
        for texts in batches:
            known = [t if model.languages and t is not None and LETTER.search(t) else None for t in texts]
            parts = [_score(known[i : i + BATCH], place, weights, model.languages) for i in range(0, len(known), BATCH)]
            yield pd.DataFrame([row for part in parts for row in part], columns=["lang_pred", "score"])

    return predict(text)


def _score(texts: list[str | None], place: np.ndarray, weights: np.ndarray, languages: list[str]) -> list[tuple[str, float]]:
    if not languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    matrix = np.zeros((len(texts), len(weights)), dtype=np.float32)
    for row, text in zip(matrix, texts):
        if text is not None:
            row[place[gram_codes(text)]] = 1
    matrix[:, 0] = 0
    scores = matrix @ weights / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))
    best = scores.argmax(axis=1)
    found = np.clip(scores[np.arange(len(texts)), best], 0, 1).astype(float)
    return [(UNKNOWN, 0.0) if t is None else (languages[b], s) for t, b, s in zip(texts, best, found)]


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    found = docs.drop("lang_pred", "score").withColumn("_found", predicted_language(model, F.col(text)))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")
