"""The packing plan against the exact optimum, on small histograms of lengths."""

from __future__ import annotations

import random
from functools import cache

import numpy as np

from wordtide.llm.packing import plan_sequences, solve_weights


def fewest_sequences(pieces, capacity):
    """By trying, for the longest piece left, every set of others that may join it."""
    @cache
    def fewest(left):
        if not left:
            return 0
        best = len(left)
        def join(rest, room, kept):
            nonlocal best
            if not rest:
                best = min(best, 1 + fewest(kept))
                return
            if rest[0] <= room:
                join(rest[1:], room - rest[0], kept)
            join(rest[1:], room, (*kept, rest[0]))
        join(left[1:], capacity - left[0], ())
        return best
    return fewest(tuple(sorted(pieces, reverse=True)))


def test_small_plans_are_near_the_optimum():
    rng, over = random.Random(2), 0
    for _ in range(60):
        pieces = rng.choices(range(1, 21), k=rng.randint(1, 9))
        counts = np.bincount(pieces, minlength=21)
        best = fewest_sequences(pieces, 20)
        uses = solve_weights(counts, 20)
        held = np.zeros(21)
        for inside, times in uses.items():
            assert sum(inside) <= 20
            for length in inside:
                held[length] += times
        assert np.allclose(held, counts)                      # every piece is covered, none twice
        assert sum(pieces) / 20 - 1e-9 <= sum(uses.values()) <= best + 0.5
        plan = plan_sequences(counts, 20)
        assert np.array_equal(sum((np.bincount(inside, minlength=21) * n for inside, n in plan), np.zeros(21, int)), counts)
        planned = sum(n for _, n in plan)
        assert planned <= best + 1
        over += planned > best
    assert over <= 3


def test_the_program_places_almost_all_pieces_together():
    rng = np.random.default_rng(4)
    counts = np.bincount(np.minimum(rng.geometric(0.01, 40_000), 256), minlength=257)
    uses = solve_weights(counts, 256)
    bound = counts @ np.arange(257) / 256
    assert sum(uses.values()) <= 1.002 * bound
    assert sum(n for _, n in plan_sequences(counts, 256)) <= 1.002 * bound + 2
    assert solve_weights(np.zeros(257, int), 256) == {}
