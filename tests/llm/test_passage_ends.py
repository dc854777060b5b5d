"""How far two texts go on alike. The words are numbers made up for the test."""

from __future__ import annotations

import time

import numpy as np

from revscope.llm.passages import reach


def _seconds(pairs) -> float:
    taken = []
    for _ in range(3):
        start = time.process_time()
        for a, b in pairs:
            reach(a, b)
        taken.append(time.process_time() - start)
    return min(taken)


def test_an_edit_is_bridged_from_three_equal_words_on():
    a = np.arange(100, 140, dtype=np.uint32)
    for equal, found in ((2, (5, 5)), (3, (9, 9))):
        b = np.concatenate([a[:5], [7], a[6 : 6 + equal], np.arange(200, 230)]).astype(np.uint32)
        assert reach(a, b) == found
    assert reach(a[:2], a[:2]) == (2, 2) and reach(a[:1], a[1:2]) == reach(a[:0], a) == (0, 0)


def test_unrelated_texts_are_told_apart_without_a_search():
    draw = np.random.default_rng(5)
    unrelated = [tuple(draw.integers(0, 2**32, (2, 64), dtype=np.uint32)) for _ in range(300)]
    searched = [(np.append(a, [1, 2, 3]).astype(np.uint32), np.append(b, [1, 2, 3]).astype(np.uint32)) for a, b in unrelated]
    assert _seconds(unrelated) < 0.4 * _seconds(searched)
