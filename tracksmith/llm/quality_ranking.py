"""Document quality scores learnt from preference pairs (Bradley-Terry model).

The chance that one document is preferred to another is the logistic function
of their score difference.  Scores are linear in text features, so the weights
come from a logistic regression without intercept on feature differences of
(good, bad) pairs.  The cut-off is a quantile of the labelled documents' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.shingles import text_words, window_hashes
from tracksmith.llm.tables import read_table
from tracksmith.session import ship_package

#: Labelled documents used for fitting at most, and preference pairs drawn from them.
MAX_LABELLED = 20_000
MAX_PAIRS = 200_000
PENALTY = 1e-3
#: Score at the cut-off, below which a document is predicted to be poor.
CUTOFF_SCORE = 0.3
FEATURES = ("upper", "symbols", "marks", "bars", "digits", "stops", "line_breaks", "word_length", "long_words",
            "distinct_words", "repeated_words", "repeated_windows", "size", "tiny")

_GROUPS = {"upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "symbols": b"#*$%&<>@^~\\{}[]=", "marks": b"!?",
           "bars": b"|", "digits": b"0123456789", "stops": b".,;:", "line_breaks": b"\n", "high": bytes(range(192, 256))}
_MEMBERS = np.zeros((256, len(_GROUPS)))
for _k, _g in enumerate(_GROUPS.values()):
    _MEMBERS[list(_g), _k] = 1


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of FEATURES per text, each between 0 and about 1."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text, words in zip(out, texts, text_words(texts)):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        counts = dict(zip(_GROUPS, np.bincount(data, minlength=256) @ _MEMBERS))
        n = len(words)
        letters = counts["upper"] + counts["lower"] + counts["high"]
        if n:
            per_word = len(data) / n - 1
            share = [counts[k] / n for k in ("symbols", "marks", "bars", "digits", "stops", "line_breaks")]
            share = [np.sqrt(min(x, 1.0)) for x in share]
            repeated = np.mean(words[1:] == words[:-1]) if n > 1 else 0.0
            windows = 1 - len(np.unique(window_hashes(words, 3))) / max(n - 2, 1)
            row[:] = [np.sqrt(counts["upper"] / max(letters, 1)), *share, min(per_word / 10, 2), min(max(per_word - 7, 0), 5) / 5,
                      len(np.unique(words)) / n, np.sqrt(repeated), np.sqrt(max(windows, 0)), min(np.log1p(n) / 10, 1), 0]
        row[-1] = 1 / (1 + n)
    return out


@dataclass(frozen=True)
class Ranking:
    """A fitted linear score and its cut-off."""

    weights: tuple[float, ...]
    cutoff: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1, which are CUTOFF_SCORE at the cut-off."""
        odds = CUTOFF_SCORE / (1 - CUTOFF_SCORE) * np.exp(np.clip(features @ np.array(self.weights) - self.cutoff, -30, 30))
        return odds / (1 + odds)


def fit_pairs(good: np.ndarray, bad: np.ndarray, max_pairs: int = MAX_PAIRS) -> np.ndarray:
    """Weights that maximise the likelihood of preferring ``good`` rows to ``bad`` ones (Newton steps)."""
    rng = np.random.default_rng(7)
    n = min(max_pairs, 20 * max(len(good), len(bad)))
    x = good[rng.integers(len(good), size=n)] - bad[rng.integers(len(bad), size=n)]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (1 - p) / n - PENALTY * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x / n + PENALTY * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def best_quantile(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score quantile, in thousandths, at which cutting makes the fewest mistakes of both kinds.

    Mistakes are counted as shares of the good and of the poor documents, so
    that a rare kind weighs as much as a common one.
    """
    levels = np.arange(0, 1000) / 1000
    cuts = np.quantile(scores, levels)
    lost = np.array([np.mean(scores[labels == 1] < c) + np.mean(scores[labels == 0] >= c) for c in cuts])
    return float(np.mean(cuts[lost == lost.min()]))


def fit_ranking(features: np.ndarray, labels: np.ndarray) -> Ranking:
    """Fit on labelled feature rows; without both labels every text gets the same, passing score."""
    if len(set(labels.tolist())) < 2:
        return Ranking((0.0,) * len(FEATURES), -1.0)
    w = fit_pairs(features[labels == 1], features[labels == 0])
    return Ranking(tuple(w), best_quantile(features @ w, labels))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, chosen by checksum, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_ranking(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Ranking:
    """Fit on the documents whose quality ``labels`` tells: 1 for good, 0 for poor ones.

    At most ``max_labelled`` labels outside the held-out fifth are used, those
    with the smallest hashes of their ids.
    """
    known = (labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    features = F.pandas_udf(lambda texts: pd.Series(list(_in_parts(texts, text_features))), "array<double>")
    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(features("text").alias("features"), "quality")
              .limit(2 * max_labelled).collect())
    return fit_ranking(np.array([r["features"] for r in sample]).reshape(-1, len(FEATURES)),
                       np.array([r["quality"] for r in sample], dtype=int))


def _in_parts(texts: pd.Series, step) -> np.ndarray:
    """``step`` applied to a few hundred texts at a time, to bound the memory in use."""
    parts = [step(texts.iloc[i: i + 512].tolist()) for i in range(0, len(texts), 512)]
    return np.concatenate(parts) if parts else np.empty(0)


def quality_score(text: Column | str, ranking: Ranking) -> Column:
    """Score of a text column; null texts are scored as empty ones."""
    return F.pandas_udf(lambda texts: pd.Series(_in_parts(texts, lambda part: ranking.score(text_features(part))), dtype=float), "double")(text)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``predicted`` is 1 from CUTOFF_SCORE on.  Rows with null or repeated ids are
    scored by their texts like all others; without labels of both kinds every
    text passes; columns other than the id and the text are ignored.
    """
    ship_package(docs.sparkSession)
    ranking = learn_ranking(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score("text", ranking).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUTOFF_SCORE).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good, with all their columns."""
    ship_package(docs.sparkSession)
    ranking = learn_ranking(docs, labels)
    return docs.where(quality_score("text", ranking) >= CUTOFF_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
