"""Export lines that arrive in many batches, late and repeated, give the tables of one batch run."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from adlens.sources import tables
from adlens.streaming.repeats import add_numbers


def test_ranges_grow_together():
    draw, starts, ends, seen = random.Random(1), np.empty(0, np.int64), np.empty(0, np.int64), set()
    for _ in range(60):
        new = {draw.randrange(120) for _ in range(draw.randrange(5))} - seen
        starts, ends = add_numbers(starts, ends, np.array(sorted(new), np.int64))
        seen |= new
        assert [n for a, b in zip(starts, ends) for n in range(a, b)] == sorted(seen) and (starts[1:] > ends[:-1]).all()
    whole = add_numbers(starts, ends, np.array(sorted(set(range(120)) - seen)))
    assert [x.tolist() for x in whole] == [[0], [120]]
