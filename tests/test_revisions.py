"""Withdrawn extracts, saved panels per landing year, label gaps and profiles per release."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from paneltide.plans import ingest, reports, revisions, studies
from paneltide.plans.panel import load_extracts, load_feed, price_filled_wide
from paneltide.schemas import EXTRACTS_SCHEMA, FEED_SCHEMA, PANEL_SERIES
from paneltide.sources.feed import observations, target_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_withdrawals_add_up_and_survive_stops_and_later_runs(spark, sf0001, out_root, monkeypatch):
    feed, manifest = load_feed(spark, sf0001), load_extracts(spark, sf0001)
    ids = [r[0] for r in feed.select("extract_id").distinct().orderBy("extract_id").collect()]
    first, second, root = ids[::3], ids[1::5], f"{out_root}/wide"
    as_rows = lambda some: spark.createDataFrame([(i,) for i in some], "extract_id long")
    ingest.wide_upsert_run(feed, manifest, root, manifest.count() // 2)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        write = ingest.write_version

        def stop_at_the_state(df, place, number):
            if place.endswith("folded"):
                raise RuntimeError("stopped in a withdrawal")
            return write(df, place, number)

        m.setattr(ingest, "write_version", stop_at_the_state)
        ingest.withdraw_extracts(feed, as_rows(first), root)
    while ingest.wide_upsert_run(feed, manifest, root):  # extracts that landed since
        pass
    ingest.withdraw_extracts(feed, as_rows([*second, -1]), root)  # also finishes what was stopped
    ingest.wide_upsert_run(feed, manifest, root)
    left = feed.where(~F.col("extract_id").isin(first + second))
    assert _rows(ingest.read_wide_state(spark, root)) == _rows(price_filled_wide(observations(target_rows(left))))
    ingest.withdraw_extracts(feed, as_rows(ids), root)
    assert ingest.read_wide_state(spark, root).isEmpty()


def test_repeats_for_later_years_are_not_shuffled(spark, sf0001):
    plan = studies.area_years_as_of(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan and "Exchange" not in plan.split("Generate explode")[0]


def test_missing_measures_and_repeated_rows_are_no_changes(spark, out_root):
    # Made-up figures: (row_seq, extract_id, area_code, label, figure).
    figures = [
        (1, 1, "A", "volume", "10"), (1, 1, "A", "volume", "10"), (2, 1, None, "volume", "7"), (3, 1, "B", "price", "2"),
        (4, 2, "A", "price", "(D)"), (5, 3, "A", "price", "3"), (6, 3, "B", "volume", "5"), (7, 9, "C", "volume", "5"),
    ]
    slice_of = {"source_desc": "SURVEY", "commodity_desc": "HONEY", "agg_level_desc": "STATE", "year": 2020}
    names = [f.name for f in FEED_SCHEMA]
    rows = [slice_of | {"row_seq": n, "extract_id": e, "area_code": a, "short_desc": PANEL_SERIES[m], "value_text": v} for n, e, a, m, v in figures]
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], FEED_SCHEMA).write.parquet(f"{out_root}/stat_feed.parquet")
    landed = [{"extract_id": e, "landed_at": datetime(2020 + e, 6, 1)} for e in (1, 2, 3, 4)]
    landed = [tuple(r.get(f.name) for f in EXTRACTS_SCHEMA) for r in landed]
    spark.createDataFrame(landed, EXTRACTS_SCHEMA).write.parquet(f"{out_root}/feed_extracts.parquet")
    changes = revisions.panel_release_changes(spark, out_root, f"{out_root}/saved").select("as_of_year", "area_code", "change", "volume", "price")
    assert _rows(changes) == [(2021, "A", "added", 10.0, None), (2023, "A", "changed", 10.0, 3.0), (2023, "B", "added", 5.0, 2.0)]
    saved = revisions.release_panels(spark, f"{out_root}/saved/release_panels", 2024).select("area_code", "share")
    assert _rows(saved) == [("A", 10 / 15), ("B", 5 / 15)]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_profiles_per_release_are_close_to_exact_counts(spark, request, out_root, scale):
    folder = request.getfixturevalue(scale)
    exact = duckdb.sql(f"""
        WITH feed AS (
            SELECT * FROM '{folder}/stat_feed.parquet'
            WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
        )
        SELECT release_label, count(DISTINCT e.extract_id), count(f.extract_id), count(DISTINCT area_code),
               count(DISTINCT CASE WHEN area_code IS NOT NULL THEN (area_code, year, source_desc, short_desc) END)
        FROM '{folder}/feed_extracts.parquet' e LEFT JOIN feed f USING (extract_id)
        GROUP BY ROLLUP (release_label)""").fetchall()
    half = load_extracts(spark, folder).count() // 2 + 1
    found = {r[0]: tuple(r)[1:] for r in ingest.release_profile(spark, folder, out_root, max_extracts=half).collect()}
    assert set(found) == {r[0] for r in exact}
    for label, extracts, rows, areas, cells in exact:
        assert found[label][:2] == (extracts, rows), label
        assert found[label][2:] == pytest.approx((areas, cells), rel=0.05), label


def test_history_has_one_open_span_per_cell_without_gaps(spark, sf0001, out_root):
    history = revisions.cell_value_history(spark, sf0001, out_root)
    cells = history.groupBy(reports.CELL_KEYS).agg(
        F.count_if(F.col("valid_to").isNull()).alias("open"),
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("last"),
        F.array_sort(F.collect_list("valid_from")).alias("starts"),
        F.array_sort(F.collect_list("valid_to")).alias("ends"),
    )
    assert cells.where("open <> 1 OR versions <> last OR slice(starts, 2, versions) <> ends").isEmpty()
    assert not cells.where("versions > 1").isEmpty()
