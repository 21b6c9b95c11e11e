"""Positions and quantiles over ranges of rows, against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneltide.operators.ordering import exact_quantiles, numbered
from paneltide.operators.windows import rank_within
from paneltide.plans.panel import panel_from_feed


@pytest.fixture(scope="module")
def rows(spark):
    """Four groups, one of them missing and one with most rows; values repeat and some are missing."""
    rng = random.Random(5)
    made = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, 0.0, 0.0, 1.5, rng.random()]), i) for i in range(4000)]
    return made, spark.createDataFrame(made, "k string, x double, id int").repartition(7)


def test_positions_equal_a_plain_sort(rows):
    made, df = rows
    got = numbered(df, ["k"], [F.col("x").desc(), F.col("id").asc()])
    assert got.columns == ["k", "x", "id", "position", "group_rows"]
    found = {r["id"]: (r["position"], r["group_rows"]) for r in got.collect()}
    for key in ("a", "b", "c", None):
        group = sorted((r for r in made if r[0] == key), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [found[r[2]] for r in group] == [(i, len(group)) for i in range(1, len(group) + 1)]


def test_positions_of_a_whole_table_and_of_none(rows):
    made, df = rows
    assert sorted(r["position"] for r in numbered(df, [], [F.col("x")]).collect()) == list(range(1, len(made) + 1))
    assert numbered(df.where("id < 0"), ["k"], [F.col("x")]).collect() == []


@pytest.mark.parametrize("least", [0, 3990, 3999, 5000])
def test_quantiles_equal_numpy(rows, least):
    made, df = rows
    values = [r[1] for r in made if r[1] is not None and r[2] >= least]
    row = exact_quantiles(df.where(F.col("id") >= least), F.col("x"), [0, 0.5, 0.9, 1], ["a", "b", "c", "d"]).first()
    assert row["rows"] == len(values)
    expected = np.quantile(values, [0, 0.5, 0.9, 1]).tolist() if values else [None] * 4
    assert list(row[1:]) == (pytest.approx(expected) if values else expected)


def test_no_task_ranks_a_whole_year(spark, sf0001):
    ranked = rank_within(panel_from_feed(spark, sf0001))
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan and "rank(" not in plan
