"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import negatives
from kerbside.llm.negatives import hard_negatives, packed_products

VECTORS = "vec_id bigint, embedding array<double>, label int, anchor string, units string"


@pytest.mark.parametrize("size", [1, 300, 70_000, 2**22])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, c = rng.integers(-size, size + 1, (7, 33)), rng.integers(-size, size + 1, (11, 33))
    assert (packed_products(a, c) == a @ c.T).all()
    assert (packed_products(a[:, :0], c[:, :0]) == 0).all()


def mined(rows, every):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) and abs(x) <= 16384 for x in v)]
    result = []
    for i, v, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other == label) for j, w, other in usable if len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2] and s[1] != i][:5]:
            fit = [s for s in scored if not s[2] and -50 * score <= -100 * s[0] <= -95 * score][:3]
            result += [(i, positive, rank, j, -score, -n) for rank, (n, j, _) in enumerate(fit, 1)]
    return result


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PART", 40)  # several parts on both sides
    pick = random.Random(2)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(6)], i % 4) for i in range(300)]  # many equal scores
    rows += [(300, None, 1), (301, [0.1] * 6, None), (302, [0.1] * 5 + [None], 1), (303, [0.1] * 5 + [float("nan")], 1), (304, [float("inf")] * 6, 1),
             (306, [0.5, 0.5], 1), (305, [0.5, 0.5], 1), (307, [0.5, 0.3], 2), (None, [0.1] * 6, 1), (309, [1e9] * 6, 1), (308, [16000.0] * 6, 1), (310, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 3 == 0).collect()]
    assert len(got) > 500 and sorted(got) == sorted(mined(rows, 3))
    assert hard_negatives(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0
    twice = hard_negatives(table.where("vec_id in (305, 306, 307)").unionAll(table.where("vec_id = 306")), F.col("vec_id") % 3 == 0)
    assert {r.anchor_id for r in twice.collect()} == {306}
