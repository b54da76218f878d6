"""Toxic texts by a lexicon that also catches misspelled terms.

The lexicon holds the words and word stems that labelled toxic texts have and clean
ones lack. It is kept as a trie. A Levenshtein automaton walks
the trie along each distinct word, so one pass finds every term within one edit. A
hit counts as quoted when quotation marks or a word of reporting stand near it. A
small calibrated network turns the counts of plain, misspelled and quoted hits into
a probability."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import saved
from centroidal.llm.network import fit_network, labelled_sample
from centroidal.llm.quality import score_documents
from centroidal.llm.words import pieces, text_bytes, words_of
from centroidal.sources.tables import table

#: Words that report what someone else said.
REPORTING = re.compile(rb"\b(said|says|called|quote|quoted|the word|the term|sagte|nannte|wort|dit|mot|dijo|palabra)\b", re.I)
QUOTES = re.compile("\"|“|”|„|‘|«|»".encode())
#: Bytes on each side of a hit that tell whether it is quoted.
CONTEXT = 40
STEMS = (4, 5, 6, 7)
#: Log-likelihood that a term must gain: a million words and stems are tried.
EVIDENCE = math.log(1e6 / 0.05)
#: Words whose distance a task remembers.
REMEMBERED = 200_000
#: Longer words count as having this many bytes in the quick test.
LONGEST = 63
#: Terms shorter than this must be spelled exactly.
EDITED = 5

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def learn_terms(sample: DataFrame) -> dict[str, bool]:
    """Terms of `sample(text, label)`, a bounded table, and whether each is a stem.

    A term is kept when the share of toxic texts among those that have it can't be
    chance, given how many words and stems were tried, and is nine tenths or more."""
    known = sample.where("text is not null")
    total = known.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not total.toxic or total.toxic == total.n:
        return {}
    base = total.toxic / total.n
    words = known.select(F.xxhash64("text").alias("id"), "label", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) >= 4")
    stems = [F.when(F.length("word") > n, F.left("word", F.lit(n))) for n in STEMS]
    units = words.select("id", "label", F.explode(F.array(F.concat("word", F.lit("$")), *stems)).alias("unit")).where("unit is not null")
    # Terms need evidence from toxic texts first; only those are looked up in clean ones.
    toxic = units.where("label = 1").distinct().groupBy("unit").agg(F.count("*").alias("toxic"))
    toxic = toxic.where(F.col("toxic") * -math.log(base) > EVIDENCE)
    clean = units.where("label = 0").join(toxic.select("unit"), "unit").distinct().groupBy("unit").agg(F.count("*").alias("clean"))
    counts = toxic.join(clean, "unit", "left").withColumn("clean", F.coalesce("clean", F.lit(0)))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / base) + F.when(share < 1, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    found = counts.where(share >= 0.9).where(evidence > EVIDENCE).collect()
    terms: dict[str, bool] = {}
    for unit in sorted((row.unit for row in found), key=lambda u: (len(u), u)):
        word = unit.rstrip("$")
        terms[word] = terms.get(word, False) or unit == word
    return terms


_steps: dict[tuple, tuple[int, int, int]] = {}


class Lexicon:
    """A trie of terms, walked by the states of a Levenshtein automaton."""

    def __init__(self, terms: dict[str, bool]):
        self.root: dict = {}
        self.stems = tuple(term for term, stem in terms.items() if stem)
        self.exact = {term for term, stem in terms.items() if not stem}
        for term, stem in terms.items():
            node = self.root
            for sign in term if len(term) >= EDITED else "":
                node = node.setdefault(sign, {})
            if node is not self.root:
                node[""] = stem
        # One edit leaves the first or the second half of a term as it was.
        keys: dict[tuple[bool, int], set[int]] = {}
        for term, stem in terms.items():
            spelled = term.encode()
            half = min(len(spelled), 4) if len(term) < EDITED else min(len(spelled) // 2, 4)
            lengths = [0] if stem else range(max(half, len(spelled) - 3), len(spelled) + 4)
            for length in lengths:
                length = min(length, LONGEST)
                keys.setdefault((True, half), set()).add(int.from_bytes(spelled[:half]) << 6 | length)
                if not stem and len(term) >= EDITED:
                    back = min(len(spelled) - half, 4)
                    keys.setdefault((False, back), set()).add(int.from_bytes(spelled[-back:]) << 6 | length)
        self.keys = {kind: np.array(sorted(found), dtype=np.int64) for kind, found in keys.items()}
        self.heads, self.tails = np.zeros(1 << 16, dtype=bool), np.zeros(1 << 16, dtype=bool)
        for (front, size), found in self.keys.items():
            (self.heads if front else self.tails)[(found >> 6 >> 8 * (size - 2) if front else found >> 6) & 0xFFFF] = True
        # The second half of a stem can be followed by anything, and an edit moves it.
        self.inner, self.reach = np.zeros(1 << 18, dtype=bool), 0
        for spelled in (term.encode() for term in self.stems if len(term) >= EDITED):
            half = len(spelled) // 2
            self.inner[_three(np.frombuffer(spelled, np.uint8), np.array([half]))] = True
            self.reach = max(self.reach, half + 5)
        self.known: dict[str, int | None] = {}

    def possible(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which words of 4 bytes or more have half of a term where it belongs."""
        some = self.heads[_pair(data, starts)] | self.tails[_pair(data, ends - 2)]
        rare = np.flatnonzero(some)
        some[rare] = self._exact(data, starts[rare], ends[rare])
        for gap in range(self.reach):
            at = np.minimum(starts + gap, ends - 3)
            some |= self.inner[_three(data, at)]
        return some

    def _exact(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length, some = np.minimum(ends - starts, LONGEST), np.zeros(len(starts), dtype=bool)
        for (front, size), keys in self.keys.items():
            key = np.zeros(len(starts), dtype=np.int64)
            for i in range(size):
                key = key << 8 | data[(starts if front else ends - size) + i]
            for value in (key << 6, key << 6 | length):
                at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                some |= keys[at] == value
        return some

    def distance(self, word: str) -> int | None:
        """0 if the word is a term or begins with a stem, 1 if it or its beginning is
        one edit away from that, else null."""
        if word in self.exact or word.startswith(self.stems):
            return 0
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = self._one_edit(word)
        return self.known[word]

    def _one_edit(self, word: str) -> int | None:
        """Walk the trie by automaton states: the edits that lead from a node at some
        depth to the prefixes of the word that are one shorter, as long and one longer."""
        padded, size = f" {word}  ", len(word)
        stack = [(self.root, 0, (2, 0, 1))]
        while stack:
            node, depth, state = stack.pop()
            if node.get("") or ("" in node and -1 <= size - depth <= 1 and state[size - depth + 1] <= 1):
                return 1
            if depth <= size:
                one, two, three = padded[depth : depth + 3].ljust(3)
                # With the edit spent, only the letters at hand lead on.
                for sign in node if 0 in state else {one, two, three}:
                    if sign and sign in node:
                        after = _step(state, (sign != one, sign != two, sign != three))
                        if min(after) <= 1:
                            stack.append((node[sign], depth + 1, after))
        return None


def _step(state: tuple[int, int, int], differs: tuple[bool, ...]) -> tuple[int, int, int]:
    """The state one sign further down the trie."""
    if (state, differs) in _steps:
        return _steps[state, differs]
    short = min(state[1] + 1, state[0] + differs[0])
    same = min(short + 1, state[2] + 1, state[1] + differs[1])
    _steps[state, differs] = short, same, min(same + 1, state[2] + differs[2])
    return _steps[state, differs]


def _pair(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return data[at].astype(np.int64) << 8 | data[at + 1]


def _three(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number under 2 ** 18 for the three bytes from `at` on."""
    return (data[at].astype(np.int64) << 12 ^ data[at + 1].astype(np.int64) << 6 ^ data[at + 2]) & 0x3FFFF


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Exact, misspelled and quoted hits of every text, as counts and by length."""
    data, offsets = text_bytes(texts)
    words = words_of(_LETTERS[data], offsets)
    hits = np.zeros((len(texts), 3))
    length = words.ends - words.starts
    at = np.flatnonzero(length >= 4)
    at = at[lexicon.possible(words.data, words.starts[at], words.ends[at])]
    _, first, same = np.unique(words.hashes[at], return_index=True, return_inverse=True)
    spelled = (bytes(words.data[words.starts[i] : words.ends[i]]).decode("utf-8", "replace") for i in at[first])
    distance = np.array([-1 if (d := lexicon.distance(w)) is None else d for w in spelled], dtype=np.int64)
    found = at[distance[same] >= 0]
    kind = distance[same][distance[same] >= 0]
    for i, edits, row in zip(found, kind, np.searchsorted(words.rows, found, side="right") - 1):
        left = bytes(data[max(offsets[row], words.starts[i] - CONTEXT) : words.starts[i]])
        right = bytes(data[words.ends[i] : min(offsets[row + 1], words.ends[i] + CONTEXT)])
        quoted = (QUOTES.search(left) and QUOTES.search(right)) or REPORTING.search(left)
        hits[row, 2 if quoted else edits] += 1
    counts = np.diff(words.rows)[:, None]
    return np.hstack([np.minimum(hits, 3), np.log1p(hits * 100 / np.maximum(counts, 1))])


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> Callable[[pa.Array], np.ndarray]:
    """Learn a scorer of texts from `labels(doc_id, label)`: the probability of label 1.

    Learns from bounded samples outside the held-out fifth of the ids. Null and
    empty texts have a score like any other."""
    sample = saved(labelled_sample(documents, labels, label), "toxicity-sample")
    lexicon = Lexicon(learn_terms(sample))

    def inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(_features(batch["text"], lexicon)), pa.list_(pa.float64())), batch["label"]], ["x", "label"])

    rows = sample.mapInArrow(inputs, "x array<double>, label int").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 6))
    order = np.lexsort(x.T)
    network = fit_network(x[order], rows["label"].to_numpy()[order], units=8)
    return lambda texts: network.probabilities(_features(texts, lexicon))


def toxicity_job(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score every document; those at or over the threshold count as toxic."""
    documents = table(spark, tables_dir, "documents")
    return score_documents(documents, fit_toxicity(documents, table(spark, tables_dir, "labels")), threshold)
