"""Text quality by positive-unlabelled learning.

Only trusted good texts are labelled; the rest of the web is a mixture. A small
network is fitted with the non-negative unbiased risk: the unlabelled texts
count as bad, less the share of good ones among them, and that difference may
not fall below zero. The share (the class prior) is estimated from the data:
it is the smallest ratio, over score thresholds, of unlabelled to good texts
above the threshold, found with a first network that tells the two apart.

The network is fitted in numpy on a bounded sample of rows; scoring runs over
all texts next to them.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import add_columns

SAMPLE_ROWS = 20_000  # most good and most unlabelled texts used for fitting
HIDDEN = 16
_PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)


def features(text: str | None) -> list[float]:
    """Shares of character classes, and word and line statistics; all zero for texts without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * (len(_PUNCTUATION) + 11)
    n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    groups = [n[65:91].sum(), n[97:123].sum(), n[48:58].sum(), n[128:].sum(), n[10], n[9] + n[13] + n[:9].sum()]
    lines = [x for x in raw.split(b"\n") if x]
    counts = Counter(words)
    shares = np.sqrt([*n[_PUNCTUATION], *groups])
    return [*shares.tolist(), math.log(len(words)) / 10, len(raw) / len(words) / 10, len(counts) / len(words),
            max(counts.values()) / len(words), len(set(lines)) / max(1, len(lines))]


class Network:
    """One hidden layer; gives the log-odds of a text being good."""

    def __init__(self, inputs: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 0.02
        self.weights = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self._moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        self._step = 0

    def _hidden(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        return x, np.tanh(x @ self.weights[0] + self.weights[1])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self._hidden(x)[1] @ self.weights[2] + self.weights[3]

    def learn(self, x: np.ndarray, slope: np.ndarray, rate: float = 0.01, decay: float = 1e-3) -> None:
        """One Adam step, given the loss's slope in each row's log-odds."""
        x, h = self._hidden(x)
        back = slope[:, None] * self.weights[2] * (1 - h * h)
        self._step += 1
        for w, g, (m, v) in zip(self.weights, (x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)),
                                self._moments):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** self._step)) / (np.sqrt(v / (1 - 0.999 ** self._step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batches(good: np.ndarray, unlabelled: np.ndarray, steps: int, seed: int, size: int = 512):
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        yield good[rng.integers(len(good), size=size)], unlabelled[rng.integers(len(unlabelled), size=size)]


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> float:
    """Share of good texts among the unlabelled.

    Each half of the rows is scored by a separator fitted on the other half.
    """
    scores = ([], [])
    for half in (0, 1) if min(len(good), len(unlabelled)) > 1 else (0, 0):
        net = Network(np.concatenate([good, unlabelled]))
        seen, rest = [[x[k::2] if len(x) > 1 else x for x in (good, unlabelled)] for k in (half, 1 - half)]
        for p, u in _batches(*seen, steps, seed=1):
            x = np.concatenate([p, u])
            net.learn(x, (sigmoid(net.log_odds(x)) - np.repeat([1.0, 0.0], len(p))) / len(x), decay=0.01)
        for found, x in zip(scores, rest):
            found.append(net.log_odds(x) - np.median(net.log_odds(rest[0])))
    p, u = (np.sort(np.concatenate(x)) for x in scores)
    cuts = np.quantile(p, np.linspace(0, 0.5, 51))  # at least half of the good texts above each
    above = [1 - np.searchsorted(x, cuts) / len(x) for x in (p, u)]
    noise = 1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u))
    best = np.argmin((above[1] + noise) / above[0])
    share = above[1][best] / above[0][best]
    # lean low by 1.5 standard errors: too high a share would explain every unlabelled text as good
    error = np.sqrt(share * max(0.0, 1 - share) * (1 / len(p) + 1 / len(u)))
    return float(np.clip(share - 1.5 * error, 0.05, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 3000) -> Network:
    """Minimises the non-negative risk of the logistic loss."""
    prior = estimate_prior(good, unlabelled) if prior is None else prior
    net = Network(np.concatenate([good, unlabelled]))
    for k, (p, u) in enumerate(_batches(good, unlabelled, steps, seed=2)):
        good_odds, other_odds = net.log_odds(p), net.log_odds(u)
        as_bad = np.logaddexp(0, other_odds).mean() - prior * np.logaddexp(0, good_odds).mean()
        bad_p, bad_u = -prior * sigmoid(good_odds) / len(p), sigmoid(other_odds) / len(u)
        if as_bad < 0:  # overfitted: step back on this part alone
            slopes = -bad_p, -bad_u
        else:
            slopes = bad_p + prior * (sigmoid(good_odds) - 1) / len(p), bad_u
        net.learn(np.concatenate([p, u]), np.concatenate(slopes), rate=0.01 * (1 - k / steps) + 1e-4)
    return net


FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])


def _sample(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the documents whose ids hash lowest, at most ``rows``."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text")  # at most `rows` ids
    found = add_columns(texts, "text", FEATURES, lambda: lambda t: [[features(x) for x in t]])
    return np.array([r.features for r in found.select("features").limit(rows).collect()], float)


def train(docs: DataFrame, good: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Fit on documents of ``good`` (doc_id) as positives and all of ``docs`` as unlabelled.

    Without any good text there is nothing to learn: every text then scores 0.5.
    """
    positives, others = _sample(docs, good, rows), _sample(docs, docs, rows)
    if not len(positives) or not len(others):
        undecided = Network(np.array([features(None)]))
        undecided.weights[2][:] = 0
        return undecided
    return fit(positives, others)


def score(docs: DataFrame, model: Network) -> DataFrame:
    """``docs`` with ``score``, the probability of being good. NULL reads as empty."""
    def start():
        return lambda texts: [sigmoid(model.log_odds(np.array([features(t) for t in texts]))).tolist()]

    return add_columns(docs, "text", T.StructType([T.StructField("score", T.DoubleType())]), start)
