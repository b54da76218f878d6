"""Text quality: random-indexing word vectors pooled per document, scored by a
small calibrated network.

Words enter as themselves, by a hash, and by their shape (`Ab.`, `AB!`, `ab&`), so a
model knows poor vocabulary and carries over to words and languages it hasn't seen.
Every word and shape has a fixed random index vector; its context vector is the sum
of its neighbours' index vectors over the sample. A document is the mean of its
words' and shapes' vectors, with its length and its shares of repeated words and
word pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import saved
from centroidal.llm.network import fit_network, held_out, labelled_sample
from centroidal.llm.words import Words, pieces, shingle_sets, split_words, text_bytes, words_of
from centroidal.sources.tables import table

#: Hashed shapes and, after them, hashed words that have a vector.
SHAPES, WORDS, WIDTH, REACH = 4096, 1 << 15, 32, 2

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[65:91] = 65
_KINDS[97:123] = 97
_KINDS[128:] = 97
_KINDS[48:58] = 48
_KINDS[[9, 10, 11, 12, 13]] = 32
_INDEX = np.random.default_rng(3).choice(np.array([-1, 0, 1], np.float32), (SHAPES + WORDS, WIDTH), p=[0.1, 0.8, 0.1])


def _shapes(column: pa.Array) -> Words:
    """Words with letters, digits and white space reduced to one sign per run."""
    data, offsets = text_bytes(column)
    kinds = _KINDS[data]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[(offsets < len(kinds))]] = True
    return words_of(kinds[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])


def _places(column: pa.Array) -> list[tuple[Words, np.ndarray]]:
    """The shapes and the words of a column, each with the places of their vectors."""
    shapes, words = _shapes(column), split_words(column)
    return [(shapes, (shapes.hashes % np.uint64(SHAPES)).astype(np.int64)), (words, (words.hashes % np.uint64(WORDS)).astype(np.int64) + SHAPES)]


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed index vectors of each word's and shape's neighbours, one table for each task."""
    total = np.zeros(_INDEX.shape, np.float32)
    for batch in pieces(batches):
        for words, place in _places(batch["text"]):
            owner, near = words.owner(), np.zeros((len(place), WIDTH), np.float32)
            for gap in range(1, REACH + 1):
                same = (owner[gap:] == owner[:-gap])[:, None]
                near[:-gap] += _INDEX[place[gap:]] * same
                near[gap:] += _INDEX[place[:-gap]] * same
            order = np.argsort(place, kind="stable")
            found, first = np.unique(place[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(near[order], first, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["vectors"])


def _features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of network inputs for every text."""
    pooled = []
    for words, place in _places(column):
        counts = np.diff(words.rows)
        some = np.flatnonzero(counts)
        pooled.append(np.zeros((len(counts), vectors.shape[1])))
        if len(some):
            pooled[-1][some] = np.add.reduceat(vectors[place], words.rows[:-1][some], axis=0) / counts[some, None]
    distinct = [np.diff(shingle_sets(words, n)[1]) / np.maximum(counts - n + 1, 1) for n in (1, 2)]
    return np.column_stack([*pooled, np.log1p(counts), *distinct])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Callable[[pa.Array], np.ndarray]:
    """Learn a scorer of texts from `labels(doc_id, label)`: the probability of label 1.

    Learns from a bounded sample outside the held-out fifth of the ids. Null and
    empty texts have a score like any other."""
    sample = saved(labelled_sample(documents, labels, label), "quality-sample")
    context = np.zeros(_INDEX.shape, np.float32)
    for row in sample.coalesce(8).mapInArrow(_contexts, "vectors binary").toLocalIterator():
        context += np.frombuffer(row.vectors, np.float32).reshape(_INDEX.shape)
    norms = np.linalg.norm(context, axis=1, keepdims=True)
    vectors = np.hstack([_INDEX, context / np.maximum(norms, 1)]).astype(np.float32)

    def inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = _features(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch["label"]], ["x", "label"])

    rows = sample.mapInArrow(inputs, "x array<double>, label int").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 4 * WIDTH + 3))
    order = np.lexsort(x.T)
    network = fit_network(x[order], rows["label"].to_numpy()[order])
    return lambda texts: network.probabilities(_features(texts, vectors))


def text_score(score: Callable[[pa.Array], np.ndarray]):
    """A column function that scores a string column with a fitted scorer."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = [score(piece["text"]) for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return run


def score_documents(documents: DataFrame, score: Callable[[pa.Array], np.ndarray], threshold: float) -> DataFrame:
    """`(doc_id, held_out, score, predicted)` for every document."""
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), text_score(score)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; those under the threshold count as poor."""
    documents = table(spark, tables_dir, "documents")
    return score_documents(documents, fit_quality(documents, table(spark, tables_dir, "labels")), threshold)
