"""Greedy tiling against a version that compares all words."""

import random
import resource

from hypothesis import given, settings
from hypothesis import strategies as st

from urbanlake.llm import tiling
from urbanlake.llm.tiling import SeedIndex


def slow_tiles(text, item, min_words):
    """Look for the longest free match from every pair of positions, until there is none."""
    free_text, free_item, tiles = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free_text[i + n] and free_item[j + n]:
                    n += 1
                best = max(best, (n, j - i, -i, j))
        n, _, i, j = best
        if n < min(min_words, len(item)) or not n:
            return tiles
        free_text[-i : n - i], free_item[j : j + n] = [False] * n, [False] * n
        tiles.append(n)


words = lambda most: st.lists(st.sampled_from("abc"), max_size=most)


@settings(max_examples=300, deadline=None)
@given(st.lists(words(30), min_size=1, max_size=3), st.lists(words(14), min_size=1, max_size=3), st.sampled_from([2, 3]), st.sampled_from([7, 1 << 20]))
def test_tiles_equal_a_comparison_of_all_words(texts, items, min_words, pairs):
    tiling._PAIRS = pairs
    found = SeedIndex.of([(i, " ".join(w)) for i, w in enumerate(items)], min_words).matches([" ".join(t) for t in texts], 0.6)
    want = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            tiles = slow_tiles(text, item, min_words)[: 1 if len(item) < min_words else None]
            if item and tiles and sum(tiles) >= 0.6 * len(item):
                want.append((t, i, len(tiles), sum(tiles)))
    assert sorted(found) == want


def test_many_repeats_in_text_and_item_need_little_memory():
    tiling._PAIRS = 1 << 20
    index = SeedIndex.of([(1, "so " * 200)], 5)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert index.matches(["so " * 200_000], 0.6) == [(0, 0, 1, 200)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000


def test_random_long_texts_with_parts_in_another_order():
    random.seed(3)
    item = [f"w{i}" for i in range(40)]
    text = [random.choice("xyz") for _ in range(3000)] + item[25:] + ["x"] + item[:25]
    assert SeedIndex.of([(1, " ".join(item))], 5).matches([" ".join(text)], 0.9) == [(0, 0, 2, 40)]
