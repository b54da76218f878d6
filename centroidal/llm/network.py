"""A two-layer NumPy network with temperature-calibrated probabilities, and the
bounded labelled sample that it learns from."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a fit learns from.
SAMPLE_ROWS = 20_000


def held_out(key: Column) -> Column:
    """True for the fifth of the keys whose labels no fit may see."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """`(text, label)` of at most `rows` labelled documents outside the held-out
    fifth, drawn by a hash of their ids. The drawn ids are broadcast: `rows` bounds them."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


@dataclass
class Network:
    """Standardised inputs, one hidden layer of tanh units, one logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one((x - self.mean) / self.scale) @ self.hidden)
        return _with_one(inner) @ self.output

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 400, decay: float = 1e-4, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows; the rest set the temperature that
    makes the probabilities fit the labels best. Without both labels present, the
    network answers the share of label 1 for any input."""
    rng = np.random.default_rng(seed)
    scale = x.std(axis=0) if len(x) else np.ones(x.shape[1])
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    net = Network(mean, np.where(scale > 1e-6, scale, 1), np.zeros((x.shape[1] + 1, units)), np.zeros(units + 1))
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        net.output[-1] = np.log(share / (1 - share))
        return net
    order = rng.permutation(len(x))
    kept, train = order[: len(x) // 5], order[len(x) // 5 :]
    net.hidden = rng.normal(0, 1 / np.sqrt(x.shape[1]), net.hidden.shape)
    net.output = rng.normal(0, 0.1, units + 1)
    inputs, goal = _with_one((x - net.mean) / net.scale), y.astype(float)
    moments = [np.zeros_like(w) for w in (net.hidden, net.output, net.hidden, net.output)]
    for step in range(1, steps + 1):
        rows = rng.choice(train, min(2048, len(train)), replace=False)
        inner = np.tanh(inputs[rows] @ net.hidden)
        wide = _with_one(inner)
        error = (1 / (1 + np.exp(-np.clip(wide @ net.output, -30, 30))) - goal[rows]) / len(rows)
        slopes = [
            inputs[rows].T @ (np.outer(error, net.output[:-1]) * (1 - inner**2)) + decay * net.hidden,
            wide.T @ error + decay * net.output,
        ]
        for i, weights in enumerate((net.hidden, net.output)):
            moments[i] = 0.9 * moments[i] + 0.1 * slopes[i]
            moments[i + 2] = 0.999 * moments[i + 2] + 0.001 * slopes[i] ** 2
            weights -= 0.02 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(moments[i + 2] / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        logits, answers = net.logits(x[kept]), goal[kept]
        choices = np.geomspace(0.25, 8, 40)
        net.temperature = float(min(choices, key=lambda t: np.logaddexp(0, np.where(answers == 1, -logits, logits) / t).mean()))
    return net


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])
