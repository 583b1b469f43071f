"""Toxic passages by maximum-scoring segment search.

Words get log-odds of toxic against clean text under an informative
Dirichlet prior (the word's share of all text), lowered by two standard
errors so that rare words carry no weight.  A linear scan over a text finds
every maximal segment of positive total, where each neutral word costs
``DRIFT``.  The best segment's score is judged by the extreme-value law it
follows in clean text of the same length, and one logistic curve turns that
evidence into a probability.

Defined results: a null text counts as empty; an empty text has no passage
and gets the score of a clean text; repeated rows are scored one by one; a
document without a label (or with a null id) is scored but not learned from;
without labels of both classes every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTH = 5
DRIFT = 0.05
PRIOR_SHARE = 0.05
MIN_WEIGHT = 1.5
#: Labelled documents used for learning, at most.  The model and its
#: calibration are bounded by them; scoring always covers every document.
MAX_TRAINING_DOCUMENTS = 20_000


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def stem(word: str) -> str:
    return "^" + word[:STEM_LENGTH]


def log_odds(toxic: Counter, clean: Counter) -> dict[str, float]:
    """Words (and word stems) whose toxic log-odds are surely positive."""
    n_toxic, n_clean = sum(toxic.values()), sum(clean.values())
    if not n_toxic or not n_clean:
        return {}
    prior = PRIOR_SHARE * (n_toxic + n_clean)
    found = {}
    for word, t in toxic.items():
        c = clean[word]
        a = PRIOR_SHARE * (t + c)
        odds = (math.log((t + a) / (n_toxic + prior - t - a))
                - math.log((c + a) / (n_clean + prior - c - a)))
        weight = odds - 2 * math.sqrt(1 / (t + a) + 1 / (c + a))
        if weight >= MIN_WEIGHT:
            found[word] = weight
    return found


class WordWeights(dict):
    """The weight of any word: its own, else its stem's, else 0.

    Answers are remembered, for the last ``REMEMBERED`` words at most.
    """

    REMEMBERED = 200_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.known = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.REMEMBERED:
            self.clear()
        weight = self[word] = self.known.get(word) or self.known.get(stem(word), 0.0)
        return weight


def passages(words: list[str], weights: WordWeights) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, end, score), in linear time.

    The open segments form a list in which each one links to the nearest
    earlier one that starts lower, so every segment is passed over once.
    """
    open_: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, word in enumerate(words):
        weight = weights[word]
        if not weight:
            continue
        total -= DRIFT * (at - last - 1)
        first, low, total, last = at, total, total + weight, at
        j = len(open_) - 1
        while True:
            while j >= 0 and open_[j][2] >= low:
                j = open_[j][4]
            if j < 0 or open_[j][3] >= total:
                break
            first, _, low, _, link = open_[j]
            del open_[j:]
            j = link
        open_.append((first, at + 1, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in open_]


def tail_rate(weights: dict[str, float], clean: Counter) -> float:
    """The rate at which clean text's best scores thin out (Karlin-Altschul lambda)."""
    total = sum(clean.values()) + 1
    steps = [(w, (clean[k] + 0.5) / total) for k, w in weights.items()]
    rest = 1 - min(0.5, sum(p for _, p in steps))
    low, high = 1e-6, 5.0
    for _ in range(60):
        mid = (low + high) / 2
        value = rest * math.exp(-DRIFT * mid) + sum(p * math.exp(w * mid) for w, p in steps)
        low, high = (mid, high) if value < 1 else (low, mid)
    return low


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method with a small ridge."""
    a = np.column_stack([x, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2),
                               a.T @ (y - p) - 1e-3 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


class ToxicityModel:
    """Word weights with the calibration of their best segments."""

    def __init__(self, weights: dict[str, float], rate: float = 1.0):
        self.weights, self.rate, self.scale = weights, rate, 1.0
        self.slope, self.offset = 0.0, -math.inf

    def evidence(self, n_words: int, best: float) -> float:
        """Minus the log of how many such segments clean text of this length holds."""
        return self.rate * best - math.log(self.scale * max(n_words, 1))

    def calibrate(self, n_words: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> None:
        clean = toxic == 0
        self.scale = clean.sum() / (np.maximum(n_words, 1) * np.exp(-self.rate * best))[clean].sum()
        seen = np.array([self.evidence(n, s) for n, s in zip(n_words, best)])
        self.slope, self.offset = logistic(seen, toxic.astype(float))

    def score(self, n_words: int, best: float) -> float:
        z = self.slope * self.evidence(n_words, best) + self.offset
        return 1 / (1 + math.exp(-z)) if z > -700 else 0.0


def best_score(words: list[str], weights: WordWeights) -> float:
    return max((s for _, _, s in passages(words, weights)), default=0.0)


def fit(docs: DataFrame, labels: DataFrame, usable: Column,
        max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``max_documents`` labelled documents where ``usable`` holds.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  The documents are picked by a hash of their id.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # At most max_documents pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches):
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(),
                                   batch.column("toxic").to_pylist()):
                words = set(tokens(text))
                seen[toxic > 0].update(words)
                seen[toxic > 0].update({stem(w) for w in words})
            keys = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({
                "word": keys, "clean": [seen[0][k] for k in keys],
                "toxic": [seen[1][k] for k in keys]})

    counts = (sample.mapInArrow(count, "word string, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") > 2) | (F.col("clean") > 50)).collect())
    clean = Counter({r.word: r.clean for r in counts})
    weights = log_odds(Counter({r.word: r.toxic for r in counts}), clean)
    if not weights:
        return ToxicityModel({})
    model = ToxicityModel(weights, tail_rate(weights, clean))

    def measure(batches):
        of_word = WordWeights(weights)
        for batch in batches:
            words = [tokens(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "n_words": pa.array([len(w) for w in words], pa.int64()),
                "best": pa.array([best_score(w, of_word) for w in words], pa.float64()),
                "toxic": batch.column("toxic")})

    seen = sample.mapInArrow(measure, "n_words long, best double, toxic int").toPandas()
    model.calibrate(seen.n_words.to_numpy(), seen.best.to_numpy(), (seen.toxic > 0).to_numpy())
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    The passages are those that clean text would hold less than once in
    twenty texts of that length, as (first word, end, score).
    """
    @F.pandas_udf("toxicity double, toxic_passages array<struct<first:int,end:int,score:double>>")
    def judge(texts):
        import pandas as pd

        scores, found, of_word = [], [], WordWeights(model.weights)
        for text in texts:
            words = tokens(text)
            spans = passages(words, of_word)
            scores.append(model.score(len(words), max((s for _, _, s in spans), default=0.0)))
            found.append([{"first": a, "end": b, "score": s} for a, b, s in spans
                          if model.evidence(len(words), s) > 3])
        return pd.DataFrame({"toxicity": scores, "toxic_passages": found})

    # Other columns of these names give way to the new ones.
    kept = [c for c in docs.columns if c.lower() not in ("toxicity", "toxic_passages", "_judged")]
    return (docs.select(*[F.col(f"`{c}`") for c in kept], judge("text").alias("_judged"))
            .select(*[F.col(f"`{c}`") for c in kept], "_judged.toxicity", "_judged.toxic_passages"))
