"""Streaming jobs over extract files landed in steps, against the batch result.

Rows are built here and landed as three folders. The second holds a late
row with a smaller row_seq than one already seen, a suppressed figure and a
copy of an earlier row (an extract landed twice). Each stream runs on the
first two landings, stops, and restarts from its checkpoint with all three;
a further restart with nothing new must change nothing.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paneltide.operators import quality, summary
from paneltide.plans import reports
from paneltide.plans.panel import area_year_panel, price_filled_wide
from paneltide.schemas import COLONIES_LABEL, FEED_SCHEMA, REVENUE_LABEL, VOLUME_LABEL
from paneltide.sources.feed import observations, target_rows
from paneltide.streaming import feed_stream
from tests.oracle import mismatches

CELL_KEYS = ["area_code", "year", "source_desc", "short_desc"]


def _row(seq, area, year, label, text, extract=1, source="SURVEY"):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(
        row_seq=seq,
        extract_id=extract,
        source_desc=source,
        commodity_desc="HONEY",
        agg_level_desc="STATE",
        area_code=area,
        area_name=f"Area {area}",
        year=year,
        short_desc=label,
        value_text=text,
        load_time=dt.datetime(2024, 1, 1),
    )
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


LANDINGS = [
    [
        _row(10, "01", 2020, VOLUME_LABEL, "1,000"),
        _row(11, "01", 2020, COLONIES_LABEL, "10"),
        _row(12, "01", 2020, REVENUE_LABEL, "3000"),
        _row(20, "02", 2020, VOLUME_LABEL, "500"),
        _row(21, "02", 2021, VOLUME_LABEL, "700"),
    ],
    [
        # Late: a smaller row_seq than the first landing's volume for 01/2020.
        _row(4, "01", 2020, VOLUME_LABEL, "900", extract=2),
        _row(5, "02", 2020, VOLUME_LABEL, "(D)", extract=2),
        # A copy of an earlier row, from an extract landed twice.
        _row(20, "02", 2020, VOLUME_LABEL, "500", extract=1),
        _row(30, "03", 2021, VOLUME_LABEL, "50", extract=2, source="CENSUS"),
    ],
    [
        _row(40, "04", 2021, VOLUME_LABEL, "300", extract=3),
        _row(41, "04", 2021, COLONIES_LABEL, "3", extract=3),
        _row(42, "01", 2021, VOLUME_LABEL, "100", extract=3),
    ],
]


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Each partition of a stateful stream has a state store of its own, which takes longer than these few rows."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for i, rows in enumerate(LANDINGS):
        spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(root / f"landing_{i}"))
    return root


def _all_rows(spark):
    return spark.createDataFrame([r for rows in LANDINGS for r in rows], FEED_SCHEMA)


def _same(actual, expected):
    problems = mismatches(actual.columns, actual.collect(), expected.columns, [tuple(r) for r in expected.collect()])
    assert not problems, problems


def _run_in_steps(start, landing, root):
    start(f"{landing}/landing_{{0,1}}", root)
    start(f"{landing}/landing_*", root)
    start(f"{landing}/landing_*", root)


def test_cell_first_values_stream_equals_batch(spark, landing, tmp_path):
    root = str(tmp_path / "cells")
    _run_in_steps(lambda p, r: feed_stream.start_cell_first_values(spark, p, r, max_files_per_trigger=1), landing, root)
    got = feed_stream.read_cell_first_values(spark, root)
    want = quality.cell_first_values(observations(target_rows(_all_rows(spark))), CELL_KEYS)
    _same(got, want)
    first = {(r.area_code, r.year): r.first_value for r in got.where("short_desc = '%s'" % VOLUME_LABEL).collect()}
    assert first[("01", 2020)] == 900.0 and first[("02", 2020)] == 500.0


def test_coverage_counts_stream_equals_batch(spark, landing, tmp_path):
    from paneltide.operators.reshape import coverage_crosstab

    root = str(tmp_path / "coverage")
    _run_in_steps(lambda p, r: feed_stream.start_coverage_counts(spark, p, r, max_files_per_trigger=1), landing, root)
    got = feed_stream.read_coverage_counts(spark, root)
    want = coverage_crosstab(target_rows(_all_rows(spark)), "source_desc", "year", "rows")
    _same(got, want)


REPORTS = {"totals": summary.period_totals, "concentration": feed_stream.concentration_report}


def _panel(spark):
    return area_year_panel(price_filled_wide(observations(target_rows(_all_rows(spark)))))


def test_panel_reports_of_the_stream_equal_batch(spark, landing, tmp_path, monkeypatch):
    writer = feed_stream._changes_writer
    monkeypatch.setattr(feed_stream, "_changes_writer", lambda root, keys: writer(root, keys, fold_every=2))
    root = str(tmp_path / "wide")
    _run_in_steps(lambda p, r: feed_stream.start_wide_table(spark, p, r, max_files_per_trigger=1), landing, root)
    for report in REPORTS.values():
        _same(feed_stream.read_panel_report(spark, root, report), report(_panel(spark)))


@pytest.mark.parametrize("point", ["before the write", "after the write", "after the fold"])
def test_a_stop_in_a_micro_batch_loses_and_doubles_nothing(spark, landing, tmp_path, monkeypatch, point):
    """The second micro-batch stops at each point in turn and is then run again."""
    writer = feed_stream._changes_writer
    stops = [point]

    def stopping(root, keys):
        fold_every = 2 if point == "after the fold" else 50

        def write(batch, batch_id):
            if batch_id == 1 and stops == ["before the write"]:
                raise RuntimeError(stops.pop())
            writer(root, keys, fold_every)(batch, batch_id)
            if batch_id == 1 and stops:
                raise RuntimeError(stops.pop())

        return write

    monkeypatch.setattr(feed_stream, "_changes_writer", stopping)
    for name, start in {"wide": feed_stream.start_wide_table, "cells": feed_stream.start_cell_first_values}.items():
        stops[:] = [point]
        root = str(tmp_path / name)
        with pytest.raises(Exception, match=point):
            start(spark, f"{landing}/landing_*", root, max_files_per_trigger=1)
        start(spark, f"{landing}/landing_*", root, max_files_per_trigger=1)
    got = feed_stream.read_panel_report(spark, str(tmp_path / "wide"), summary.period_totals)
    _same(got, summary.period_totals(_panel(spark)))
    cells = feed_stream.read_cell_first_values(spark, str(tmp_path / "cells"))
    _same(cells, quality.cell_first_values(observations(target_rows(_all_rows(spark))), CELL_KEYS))


def test_figures_that_change_nothing_are_not_written(spark, landing, tmp_path):
    """A copy and a later figure of a known cell leave no change behind."""
    folder, root = tmp_path / "in", str(tmp_path / "out")
    rows = [[_row(10, "01", 2020, VOLUME_LABEL, "1,000")], [_row(10, "01", 2020, VOLUME_LABEL, "1,000"), _row(11, "01", 2020, VOLUME_LABEL, "7")]]
    for i, some in enumerate(rows):
        spark.createDataFrame(some, FEED_SCHEMA).coalesce(1).write.parquet(str(folder / f"landing_{i}"))
        feed_stream.start_wide_table(spark, f"{folder}/*", root)
    changes = spark.read.parquet(f"{root}/changes").select("batch_id", "volume").collect()
    assert [tuple(r) for r in changes] == [(0, 1000.0)]


def test_first_values_of_a_stream_need_no_python_worker(spark, landing):
    """A call to Python for each area-year would make a large first batch last for hours."""
    changed = feed_stream.first_values_stream(feed_stream.feed_stream(spark, f"{landing}/*"))
    plan = changed._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "TransformWithState" not in plan


def test_jobs_stream_the_feed_of_a_data_folder(spark, sf0001, tmp_path):
    root = str(tmp_path)
    for _ in range(2):  # the second run finds nothing new
        got = feed_stream.streaming_period_totals(spark, sf0001, root)
        _same(got, reports.period_totals(spark, sf0001))
    _same(feed_stream.streaming_concentration(spark, sf0001, root), reports.concentration_ratios(spark, sf0001))
