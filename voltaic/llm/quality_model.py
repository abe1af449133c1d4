"""Text quality from trusted positives and unlabelled text.

Only documents marked as good are trusted; everything else, good or bad, is unlabelled. With
the share of good documents (the class prior) estimated, the risk over negatives is the risk
over all text minus the share due to good text. That difference cannot be negative, so it is
held at zero from below while the classifier is fitted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.quality_rules import STOP_WORDS
from voltaic.llm.tables import stored, words
from voltaic.session import table

FEATURES = ("length", "word_length", "capitals", "marks", "digits", "variety", "stop_words", "line_variety")


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `features`, shape measures of the whole text; a null text counts as empty.

    Logarithms keep them in a narrow range for texts of any length. Nothing but the text is used.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": words(F.col(text)), "_chars": F.length(body), "_lines": F.split(body, r"\n+"),
        "_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")), "_digits": F.regexp_count(body, F.lit(r"\p{N}")),
        "_marks": F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s]")),
    })
    counted = split.withColumns({
        "_n": F.greatest(F.size("_words"), F.lit(1)).cast("double"),
        "_kinds": F.size(F.array_distinct("_words")) + 1,
        "_stops": F.size(F.array_intersect("_words", F.array(*map(F.lit, dict.fromkeys(STOP_WORDS))))),
        "_line_kinds": F.size(F.array_distinct("_lines")) / F.size("_lines"),
    })
    n = F.col("_n")
    values = (
        F.log1p(n), F.log1p(F.col("_chars") / n), F.log1p(10 * F.col("_capitals") / n), F.log1p(10 * F.col("_marks") / n),
        F.log1p(10 * F.col("_digits") / n), F.log(F.col("_kinds")) - F.log1p(n), F.log1p("_stops"), F.col("_line_kinds"),
    )
    return counted.select(*docs.columns, F.array(*[v.cast("double") for v in values]).alias("features"))


class Model(NamedTuple):
    """A fitted classifier: `score` is the chance that a text is good."""

    mean: list[float]
    scale: list[float]
    weights: list[float]  # the last one stands alone
    prior: float

    def score(self, features: str = "features") -> Column:
        z = F.lit(self.weights[-1])
        for i, (m, s, w) in enumerate(zip(self.mean, self.scale, self.weights)):
            z = z + (F.col(features)[i] - m) * (w / s)
        return 1 / (1 + F.exp(-z))


def _sums(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
    """Summed losses, gradients and curvature at `w` over all rows: one short row per task."""

    def add_up(batches):
        k, total = len(w), None
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, k - 1)
            x = np.c_[(x - mean) / scale, np.ones(len(x))]
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(float)
            z = x @ w
            p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            as_bad, as_good = np.logaddexp(0, z), np.logaddexp(0, -z)
            part = np.concatenate([
                [len(x), good.sum(), as_bad.sum(), good @ as_bad, good @ as_good],
                p @ x, (good * p) @ x, good @ x, ((p * (1 - p))[:, None] * x).T.dot(x).ravel()])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    parts = rows.select("features", "good").mapInArrow(add_up, "sums array<double>").collect()
    total, k = np.sum([r[0] for r in parts], axis=0), len(w)
    return [total[:5], total[5:5 + k], total[5 + k:5 + 2 * k], total[5 + 2 * k:5 + 3 * k], total[5 + 3 * k:].reshape(k, k)]


def fit(rows: DataFrame, prior: float, steps: int = 12, ridge: float = 1e-4) -> Model:
    """Fit on all `rows` (`features`, and `good`, true for trusted positives only).

    Newton steps minimise prior * risk(good as good) + max(0, risk(all as bad) - prior *
    risk(good as bad)); a step is halved until the risk falls. Each step is one pass that sends
    a few hundred numbers per task to the driver. Without a trusted positive every text gets
    the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    k = len(FEATURES)
    w, taken = np.zeros(k + 1), 0
    w[-1] = np.log(prior / (1 - prior))
    stats = rows.agg(*[f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in range(k)], F.max("good")).first()
    if not stats[-1]:
        return Model([0.0] * k, [1.0] * k, w.tolist(), prior)
    mean, scale = np.array(stats[:k]), np.maximum(np.array(stats[k:2 * k]), 1e-6)

    def at(w):
        (n, n_good, as_bad, good_as_bad, good_as_good), g_all, g_good, x_good, h = _sums(rows, mean, scale, w)
        bad_risk = as_bad / n - prior * good_as_bad / n_good
        risk = prior * good_as_good / n_good + max(0.0, bad_risk) + ridge * w @ w / 2
        # Without the risk over negatives only the first term pulls.
        slope = prior * (g_good - x_good) / n_good + (g_all / n - prior * g_good / n_good) * (bad_risk >= 0) + ridge * w
        return risk, slope, h / n + ridge * np.eye(len(w))

    risk, slope, bend = at(w)
    step = 1.0
    while taken < steps and step > 0.05:
        tried = w - step * np.linalg.solve(bend, slope)
        found = at(tried)
        taken += 1
        if found[0] < risk:
            gain, w, (risk, slope, bend), step = risk - found[0], tried, found, min(1.0, 2 * step)
            if gain < 1e-6:
                break
        else:
            step /= 2
    return Model(mean.tolist(), scale.tolist(), w.tolist(), prior)


def learn(features: DataFrame, labels: DataFrame) -> Model:
    """Fit to all rows of `features` (`doc_id`, `features`), trusting those that `labels` calls good.

    `labels` holds `doc_id` and `quality`, 1 for good. A document with several labels is trusted
    if all of them are 1; null ids and labels are ignored. Bad labels only count towards the
    prior, the share of good among the labelled (a half if nothing is labelled).
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    prior = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
    marked = features.select("doc_id", "features").join(known, "doc_id", "left").select("features", F.coalesce("good", F.lit(False)).alias("good"))
    return fit(stored(marked, "quality-training"), 0.5 if prior is None else float(prior))


def held_out() -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def text_quality(spark, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document of `documents`, learned from `labels` outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    features = stored(with_features(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"), "quality-features")
    return features.withColumn("score", learn(features, labels).score()).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose text scores at least `threshold`, with the columns of `docs`."""
    features = stored(with_features(docs.select("doc_id", "text")).drop("text"), "quality-features")
    model = learn(features, labels)
    whole = docs.select(F.struct("*").alias("doc"))
    return with_features(whole, "doc.text").where(model.score() >= threshold).select("doc.*")
