"""The compressed index against plain searches of the same sequences."""

import numpy as np
import pytest

from centroidal.llm.fm_index import FMIndex, WaveletTree


@pytest.mark.parametrize("size", [1, 2, 3, 64, 300])
def test_ranks_are_counts(size):
    symbols = np.random.default_rng(size).integers(0, size, 200)
    tree = WaveletTree(symbols, size)
    for place in (0, 1, 63, 64, 65, 128, 199, 200):
        want = np.bincount(symbols[:place], minlength=size)
        assert (tree.rank(np.arange(size), np.full(size, place)) == want).all()


@pytest.mark.parametrize("words", [1, 2, 5, 50])
@pytest.mark.parametrize("length", [1, 2, 5])
def test_repeats_are_phrases_seen_before(words, length):
    draw = np.random.default_rng(words)
    sequences = [draw.integers(0, words, n).astype(np.uint64) << np.uint64(50) for n in (1, 7, 64, 2, 40, 1, 5)]
    index = FMIndex(np.concatenate(sequences), np.cumsum([len(s) for s in sequences]))
    seen, want, place = set(), {}, 0
    for sequence in sequences:
        for i in range(len(sequence) - length + 1):
            phrase = tuple(sequence[i : i + length])
            want[place + i] = phrase in seen
            seen.add(phrase)
        place += len(sequence) + 1
    starts, again = index.repeats(length)
    assert dict(zip(starts.tolist(), again.tolist())) == want


def test_phrases_of_other_texts_are_counted():
    index = FMIndex(np.array([5, 6, 5, 6, 7, 5, 6], dtype=np.uint64), np.array([4, 7]))
    text = np.array([1, 2, 3, 1])  # 5 6 7 5 as the index numbers them
    found, low, high = index.search(text, np.arange(3), 2)
    assert dict(zip(found.tolist(), (high - low).tolist())) == {0: 3, 2: 1}  # 6 7 crosses two sequences
