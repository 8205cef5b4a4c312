"""Scores documents for toxicity with a chain of linear classifiers.

The categories are predicted one after the other. Each model sees which telling words and
word beginnings a text has, and the probabilities of the categories before it. While
training, those probabilities come from models that were fitted without the document in
question, so that later models do not learn to trust them more than they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import text_bytes, whole_rows
from embudo.llm.decontamination import words_of
from embudo.llm.stored import stored

# Labelled documents that the models are fitted on, at most. All documents are scored.
MAX_LABELLED = 10_000
# Telling features of each category, at most, and the labelled documents that must have one.
MAX_FEATURES = 500
LEAST_DOCUMENTS = 5
FOLDS = 3
BEGINNINGS = (4, 5)
REGULARISATION = 0.001


def features_of(text: bytes) -> set[bytes]:
    """The words of a text, and the beginnings of those words marked with a star."""
    words = set(words_of(text))
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class Chain:
    """``weights`` has a row for each feature, then one for each earlier category, and a column for each category."""

    categories: list[str]
    features: dict[bytes, int]
    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        scores = np.tile(self.intercepts, (len(texts), 1))
        for row, text in enumerate(texts):
            held = [self.features[f] for f in features_of(text) & self.features.keys()]
            scores[row] += self.weights[held].sum(0)
        for i in range(len(self.categories)):
            scores[:, i] = 1 / (1 + np.exp(-np.clip(scores[:, i], -500, 500)))
            scores[:, i + 1 :] += scores[:, i : i + 1] * self.weights[len(self.features) + i, i + 1 :]
        return scores


def _telling_features(rows: DataFrame, categories: Sequence[str], most: int) -> list[bytes]:
    """The features whose presence depends most on each category, by the chi-squared statistic, if they speak for it."""
    totals = rows.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    held = rows.select(F.explode("features").alias("feature"), *categories).groupBy("feature")
    held = stored(held.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where(F.col("n") >= LEAST_DOCUMENTS), "toxicity")
    found: set[bytes] = set()
    for category, positive in zip(categories, totals[1:]):
        share = (positive or 0) / max(1, totals[0])
        expected = F.col("n") * share
        spread = expected * (1 - share) * (1 - F.col("n") / (totals[0] + 1))
        lead = F.when(F.col(category) > expected, (F.col(category) - expected) ** 2 / spread)
        if 0 < share < 1:
            best = held.where(lead > 10.8).orderBy(lead.desc(), "feature").limit(most)
            found.update(bytes(r["feature"]) for r in best.select("feature").collect())
    return sorted(found)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
) -> Chain:
    """Fits the chain on documents with labels, in the order of ``categories``.

    ``labels`` has the key and a 0/1 column for each category; a null counts as 0 and
    repeated keys as 1 if any row says so. If more than ``max_labelled`` keys are labelled, a
    seeded sample of that size is used. Repeated document rows all count. A category that all or none of them have is
    predicted as its share. Each model sees the ``max_features`` most telling features of every category, so a larger
    number fits rarer words at the price of larger models.
    """
    names, categories = list(categories), [f"category{i}" for i in range(len(categories))]
    columns = [F.max(F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast("int")).alias(c) for name, c in zip(names, categories)]
    chosen = labels.where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("id")).agg(*columns)
    chosen = stored(chosen.orderBy(F.xxhash64("id"), "id").limit(max_labelled), "toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(features_of(t)) for t in text_bytes(batch.column("text"))], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "features"])

    named = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    joined = named.join(chosen, "id").select("id", *categories, "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "text")
    rows = stored(joined.mapInArrow(run, f"{kinds}, features array<binary>"), "toxicity")
    features = {f: i for i, f in enumerate(_telling_features(rows, categories, max_features))}
    size = len(features) + len(categories)
    sent = rows.sparkSession.sparkContext.broadcast(features)

    @F.udf(VectorUDT())
    def vector(held, earlier):
        values = {sent.value[f]: 1.0 for f in map(bytes, held) if f in sent.value}
        return SparseVector(size, values | {len(sent.value) + i: p for i, p in enumerate(earlier)})

    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    rows = stored(rows.select("*", fold, F.expr("cast(array() as array<double>)").alias("earlier")), "toxicity")
    weights, intercepts = np.zeros((size, len(categories))), np.zeros(len(categories))
    for i, category in enumerate(categories):
        ready = stored(rows.select("fold", category, vector("features", "earlier").alias("vector"), "id"), "toxicity")
        more = i + 1 < len(categories)
        # The models of a category do not depend on each other, and each fit is a long row of small jobs.
        parts = [ready, *(ready.where(F.col("fold") != f) for f in range(FOLDS if more else 0))]
        with ThreadPool(len(parts)) as pool:
            whole, *fitted = pool.map(inheritable_thread_target(rows.sparkSession)(lambda part: _fit(part, category, size)), parts)
        weights[:, i], intercepts[i] = whole
        if more:
            rows = stored(_with_predictions(rows, features, fitted), "toxicity")
    return Chain(names, features, weights, intercepts)


def _fit(ready: DataFrame, category: str, size: int) -> tuple[np.ndarray, float]:
    share = ready.agg((F.sum(category) + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    if ready.select(category).distinct().count() < 2:
        return np.zeros(size), float(np.log(share / (1 - share)))
    model = LogisticRegression(featuresCol="vector", labelCol=category, regParam=REGULARISATION, maxIter=50).fit(ready)
    return model.coefficients.toArray(), model.intercept


def _with_predictions(rows: DataFrame, features: dict[bytes, int], fitted: list) -> DataFrame:
    """Appends to ``earlier`` the probability that the model fitted without the row's fold gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longer = []
            for fold, held, earlier in zip(*(batch.column(c).to_pylist() for c in ("fold", "features", "earlier"))):
                weights, intercept = fitted[fold]
                score = intercept + weights[[features[f] for f in held if f in features]].sum()
                score += np.dot(weights[len(features) : len(features) + len(earlier)], earlier)
                longer.append([*earlier, 1 / (1 + np.exp(-np.clip(score, -500, 500)))])
            at = batch.schema.get_field_index("earlier")
            yield batch.set_column(at, batch.schema.field(at), pa.array(longer, batch.schema.field(at).type))

    return rows.mapInArrow(run, rows.schema)


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``(doc, probabilities)`` of every document; ``doc`` holds the whole input row, and the map has every category.

    Null and empty texts, and texts without a known feature, get the categories' base rates.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.probabilities(text_bytes(batch.column(0).field(text)))
            pairs = [list(zip(sent.value.categories, row)) for row in found.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pairs, pa.map_(pa.string(), pa.float64()))], ["doc", "probabilities"])

    rows = whole_rows(docs)
    schema = rows.select("doc", F.expr("cast(map() as map<string, double>)").alias("probabilities")).schema
    return rows.mapInArrow(run, schema)
