"""Loss groups, adjusted ROI, precedents and calibrated scores against plain versions over every row."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from adlens import jobs
from adlens.functions.measures import DIMENSIONS
from adlens.operators.adjustment import FACTORS, adjusted_roi
from adlens.operators.calibration import calibrate_scores, calibrated
from adlens.operators.loss_groups import find_loss_groups
from adlens.operators.precedents import PLAN_PRECEDENTS_SQL, plan_precedents

from .conftest import tables as table_folder
from .sqlcheck import assert_matches

CAMPAIGNS = ("row_id long, channel string, goal string, segment string, gender string, age_group string, location string, duration_days int, "
             "company string, acquisition_cost decimal(12,2), roi decimal(12,6)")


def made_campaigns(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, *(draw.choice(["a", "B", "b", None] if draw.random() < 0.1 else ["a", "b"]) for _ in range(6)), draw.choice([7, 30, 100]), draw.choice("xyz"),
             None if draw.random() < 0.05 else Decimal(draw.randrange(0, 9000)) / 100, None if draw.random() < 0.05 else Decimal(draw.randrange(0, 2_100_000)) / 1_000_000)
            for i in range(n)]


def plain_loss_groups(rows: list[dict], k: int) -> list[tuple]:
    left = [r for r in rows if r["acquisition_cost"] is not None and r["roi"] is not None]
    out = []
    while len(out) < k:
        groups: dict[tuple, list[Decimal]] = {}
        for r in left:
            for dims in (c for n in (1, 2, 3) for c in combinations(DIMENSIONS, n)):
                if all(r[d] is not None for d in dims):
                    groups.setdefault(tuple(r[d] if d in dims else None for d in DIMENSIONS), []).append(r["acquisition_cost"] * r["roi"] - r["acquisition_cost"])
        worst = min(groups, key=lambda g: (sum(groups[g]), sum(v is not None for v in g), [(v is None, v or 0) for v in g]), default=None)
        if worst is None or sum(groups[worst]) >= 0:
            break
        profits = groups[worst]
        out.append((len(out) + 1, *worst, len(profits), float(sum(profits)), 100 * sum(p > 0 for p in profits) / len(profits)))
        left = [r for r in left if any(v is not None and r[d] != v for d, v in zip(DIMENSIONS, worst, strict=True))]
    return out


@pytest.mark.parametrize("n", [0, 1, 400])
def test_loss_groups_equal_a_plain_search(spark, n):
    df = spark.createDataFrame(made_campaigns(n, n), CAMPAIGNS)
    got = [tuple(r) for r in find_loss_groups(df, 6).collect()]
    want = plain_loss_groups([r.asDict() for r in df.collect()], 6)
    assert [g[:-2] for g in got] == [w[:-2] for w in want]
    assert [x for g in got for x in g[-2:]] == pytest.approx([x for w in want for x in w[-2:]])


def test_adjusted_roi_equals_least_squares_over_rows(spark):
    rows = [r for r in made_campaigns(5, 500) if None not in r]
    # Company "w" and location "only" always stand together, so neither effect can be told from the other.
    rows += [(900 + i, "a", "a", "b", "b", "a", "only", 7, "w", Decimal(i), Decimal(1)) for i in range(5)]
    got = {(r.factor, r.value): r for r in adjusted_roi(spark.createDataFrame([*rows, *made_campaigns(6, 0)], CAMPAIGNS)).collect()}
    names = [c.split()[0] for c in CAMPAIGNS.split(", ")]
    table = [dict(zip(names, r, strict=True)) for r in rows]
    levels = [(f, v) for f in FACTORS for v in sorted({str(r[f]) for r in table})]
    x = np.array([[1, float(r["acquisition_cost"]), *(str(r[f]) == v for f, v in levels)] for r in table], float)
    y = np.array([float(r["roi"]) for r in table])
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    assert got.keys() == set(levels)
    for f, v in levels:
        changed = x.copy()
        for i, (g, w) in enumerate(levels, 2):
            if g == f:
                changed[:, i] = w == v
        if v in ("only", "w"):
            assert got[f, v].adjusted_roi is None
        else:
            assert got[f, v].mean_roi == pytest.approx(y[x[:, levels.index((f, v)) + 2] == 1].mean())
            if f not in ("location", "company"):
                assert got[f, v].adjusted_roi == pytest.approx((changed @ effects).mean(), abs=1e-9)
        assert 0 <= got[f, v].p_value <= 1
    assert adjusted_roi(spark.createDataFrame([], CAMPAIGNS)).count() == 0


def test_a_factor_that_moves_roi_is_found(spark):
    rows = [(*r[:-1], Decimal(1 + (r[1] == "a")) + Decimal(r[0] % 7) / 100) for r in made_campaigns(8, 800) if None not in r]
    got = {(r.factor, r.value): r for r in adjusted_roi(spark.createDataFrame(rows, CAMPAIGNS)).collect()}
    assert got["channel", "a"].p_value < 1e-100 and got["goal", "a"].p_value > 1e-4
    assert got["channel", "a"].adjusted_roi - got["channel", "b"].adjusted_roi == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_precedents_equal_sql_over_all_pairs(spark, scale):
    folder = table_folder(scale)
    assert_matches(jobs.plan_precedents(spark, folder), PLAN_PRECEDENTS_SQL, folder)


def test_precedents_with_many_equal_costs(spark):
    past = [(i, "Twitter", "g", "s", "w", "y", "l", 7, "c", Decimal(5 + i % 3), Decimal(i)) for i in range(300)]
    plans = [(1, "g", "s", "w", "y", 6.0), (2, "g", "s", "w", "y", 5.0), (3, "g", "s", "w", "y", float("nan")), (4, None, "s", "w", "y", 5.0), (5, "g", "s", "w", "y", 1e9)]
    plans = spark.createDataFrame(plans, "plan_id long, goal string, segment string, gender string, age_group string, acquisition_cost double")
    got = {r.plan_id: r for r in plan_precedents(plans, spark.createDataFrame(past, CAMPAIGNS), k=4).where("channel = 'Twitter'").collect()}
    assert [got[i].matches for i in range(1, 6)] == [4, 4, 0, 0, 4]
    assert [got[i].mean_roi for i in (1, 2, 5)] == [(1 + 4 + 7 + 10) / 4, (0 + 3 + 6 + 9) / 4, (2 + 5 + 8 + 11) / 4] and got[1].max_cost_gap == 0


def test_calibrated_levels_equal_the_isotonic_fit(spark):
    draw = random.Random(4)
    rows = [(run, i, None if draw.random() < 0.05 else float("nan") if draw.random() < 0.05 else round(draw.random(), run), int(draw.random() < 0.5)) for run in (1, 2, 3) for i in range(120)]
    rows.append((4, 0, None, 1))
    evals = spark.createDataFrame(rows, "run_id long, row_id long, score double, label int")
    levels = calibrate_scores(evals)
    got = {run: {} for run in (1, 2, 3)}
    for r in levels.collect():
        got[r.run_id][r.score_from, r.score_to] = Fraction(r.positives, r.rows)
    for run, fitted in got.items():
        labels: dict[float, list[int]] = {}
        for r in rows:
            if r[0] == run and r[2] is not None and r[2] == r[2]:
                labels.setdefault(r[2], []).append(r[3])
        scores = sorted(labels)

        def share(a, b):
            inside = [x for s in scores[a:b + 1] for x in labels[s]]
            return Fraction(sum(inside), len(inside))

        for i, s in enumerate(scores):
            want = max(min(share(a, b) for b in range(i, len(scores))) for a in range(i + 1))
            assert [p for (low, high), p in fitted.items() if low <= s <= high] == [want]
        assert len(set(fitted.values())) == len(fitted)
    told = calibrated(evals, levels).where("run_id = 1").collect()
    for r in told:
        usable = r.score is not None and r.score == r.score
        assert [r.probability] == ([float(p) for (low, high), p in got[1].items() if low <= r.score <= high] if usable else [None])


def test_precedents_sort_no_pairs_of_plan_and_campaign(spark, capsys):
    jobs.plan_precedents(spark, table_folder("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan or "HashJoin" in plan
    assert not [line for line in plan.splitlines() if "Window" in line and "gap" in line]
