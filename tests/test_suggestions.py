"""Titles that patrons also borrowed, with patrons of every size."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shelfrank.operators import suggestions


def by_hand(rows, limit=10):
    titles = {}
    for usr, record in rows:
        titles.setdefault(usr, set()).add(record)
    pairs = Counter(pair for held in titles.values() for pair in permutations(sorted(held), 2))
    out = {}
    for (record, other), patrons in pairs.items():
        out.setdefault(record, []).append((-patrons, -other))
    return sorted((record, -other, place, -patrons) for record, found in out.items()
                  for place, (patrons, other) in enumerate(sorted(found)[:limit], 1))


@pytest.mark.parametrize("busy_titles,per_task", [(10_000, 500), (25, 500), (25, 7), (3, 4), (0, 500)])
def test_busy_patrons_count_like_all_others(spark, monkeypatch, busy_titles, per_task):
    monkeypatch.setattr(suggestions, "CLASSES_PER_TASK", per_task)
    rng = np.random.default_rng(busy_titles)
    sizes = [1, 2, 3] * 60 + [30] * 8 + [60, 90, 150]  # few titles, many, nearly all
    rows = {(usr, int(record)) for usr, size in enumerate(sizes)
            for record in (rng.zipf(1.3, size) % 160 if size < 60 else rng.permutation(160)[:size])}
    frame = spark.createDataFrame(sorted(rows), "usr long, record long")
    got = suggestions.also_borrowed(frame, busy_titles=busy_titles)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_no_pairs(spark):
    for rows in ([], [(1, 5)], [(1, 5), (2, 6)]):
        frame = spark.createDataFrame(rows, "usr long, record long")
        assert suggestions.also_borrowed(frame).count() == suggestions.also_borrowed(frame, busy_titles=0).count() == 0
