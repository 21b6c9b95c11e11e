"""Incremental ingest and upsert under stops and restarts; sinks read back exactly."""

from __future__ import annotations

import json
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from paneltide.plans import ingest, reports
from paneltide.plans.panel import load_extracts, load_feed
from paneltide.sources.sinks import read_csv, save_table, write_csv, write_json
from paneltide.sources.versions import current_version, version_path, write_version


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_extract_copies_stay_as_landed(spark, sf001, out_root):
    final = ingest.incremental_feed_ingest(spark, sf001, output_root=out_root, max_extracts=20)
    copies = final.groupBy("row_seq").count().where("count > 1").count()
    feed_copies = (
        reports.feed_observations(spark, sf001).groupBy("row_seq").count().where("count > 1").count()
    )
    assert copies == feed_copies


def test_wide_upsert_is_idempotent_and_equals_rebuild(spark, sf001, out_root):
    feed, manifest = load_feed(spark, sf001), load_extracts(spark, sf001)
    root = f"{out_root}/wide"
    schema = ingest.wide_delta_schema(spark)
    while ingest.read_wide_state(spark, root).count() == 0:
        assert ingest.wide_upsert_run(feed, manifest, root, max_extracts=5) > 0
    # Re-merging the applied extracts (a restart before the ledger write) changes nothing.
    applied = ingest.applied_extracts(spark, f"{root}/_applied")
    replay = ingest.wide_delta(
        ingest.observations(ingest.target_rows(feed.join(applied, "extract_id", "left_semi")))
    ).select(*schema.names)
    state = ingest.stored_state(spark, root).select(*schema.names)
    merged = ingest.merge_wide(state.unionByName(replay))
    _same_multiset(merged, state)
    while ingest.wide_upsert_run(feed, manifest, root, max_extracts=15):
        pass
    _same_multiset(ingest.read_wide_state(spark, root), reports.price_filled_wide(spark, sf001))


def test_csv_round_trip_keeps_nulls_and_precision(spark, out_root):
    df = spark.createDataFrame(
        [("A", 1, 0.1 + 0.2, None), ("B", 2, None, 1e-17), ("C, D", 3, 1.0 / 3.0, 2.0), (None, 4, -0.0, 1e300)],
        "k string, n int, x double, y double",
    )
    path = f"{out_root}/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    _same_multiset(df, back)


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, out_root):
    texts = ["two\nlines", 'a "quoted" word', "back\\slash", "", None, " ", ",", '"', "\r\n", '\\"', "plain"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, a string, b string")
    write_csv(df, f"{out_root}/texts")
    assert sorted(read_csv(spark, f"{out_root}/texts", df.schema).collect()) == sorted(df.collect())
    write_csv(df.where("n IN (3, 4)"), f"{out_root}/blank")
    assert read_csv(spark, f"{out_root}/blank", df.schema).where("a = ''").count() == 1


def test_json_lines_keep_explicit_nulls(spark, out_root):
    # Made-up names with accents, as the feed can carry.
    df = spark.createDataFrame([("A", "SÃO PÉ", None), ("B", "O'HARE-EAST", 1.5)], "k string, name string, v double")
    path = f"{out_root}/json"
    write_json(df, path)
    lines = [
        json.loads(line)
        for f in sorted(os.listdir(path))
        if f.endswith(".json")
        for line in open(os.path.join(path, f), encoding="utf-8")
    ]
    assert {tuple(sorted(x)) for x in lines} == {("k", "name", "v")}
    assert {x["name"] for x in lines} == {"SÃO PÉ", "O'HARE-EAST"}
    assert [x["v"] for x in lines if x["k"] == "A"] == [None]


def test_save_table_replaces_earlier_table(spark, out_root):
    save_table(spark.createDataFrame([(1,)], "a int"), "replaced_table", f"{out_root}/t1")
    save_table(spark.createDataFrame([(2,), (3,)], "a int"), "replaced_table", f"{out_root}/t2")
    assert sorted(r.a for r in spark.table("replaced_table").collect()) == [2, 3]


def test_a_table_can_be_read_at_every_moment_of_a_rewrite(spark, out_root):
    """Reads run in a second thread while the table is replaced; each sees one whole version."""
    table = lambda n: spark.range(50).select(F.lit(n).alias("n"), "id")
    save_table(table(0), "busy_table", f"{out_root}/t")
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append([tuple(r) for r in spark.table("busy_table").groupBy("n").count().collect()])

    with ThreadPoolExecutor(1) as pool:
        reading = pool.submit(read)
        for n in range(1, 6):
            save_table(table(n), "busy_table", f"{out_root}/t", order_by=["id"])
        done.set()
        reading.result()
    assert all(len(rows) == 1 and rows[0][1] == 50 for rows in seen), seen
    save_table(spark.range(2).toDF("other"), "busy_table", f"{out_root}/t")
    assert spark.table("busy_table").columns == ["other"] and spark.table("busy_table").count() == 2


def test_a_rewrite_with_equal_columns_does_not_drop_the_table(spark, out_root):
    rows = spark.range(3)  # its column is never NULL, which a stored table does not keep
    save_table(rows, "kept_table", f"{out_root}/t")
    spark.sql("ALTER TABLE kept_table SET TBLPROPERTIES ('mark' = 'first')")
    save_table(rows, "kept_table", f"{out_root}/t")
    assert "first" in {r.value for r in spark.sql("SHOW TBLPROPERTIES kept_table").collect()}


def test_an_unfinished_version_is_not_read(spark, out_root):
    write_version(spark.range(3), f"{out_root}/v")
    os.makedirs(version_path(f"{out_root}/v", 2))  # as a stopped write leaves it
    assert current_version(spark, f"{out_root}/v") == 1
    write_version(spark.range(4), f"{out_root}/v")
    assert current_version(spark, f"{out_root}/v") == 3


def test_wide_upsert_survives_a_stop_after_writing_its_state(spark, sf001, out_root, monkeypatch):
    feed, manifest = load_feed(spark, sf001), load_extracts(spark, sf001)
    root = f"{out_root}/wide_stop"
    assert ingest.wide_upsert_run(feed, manifest, root, max_extracts=40) == 40
    before = ingest.stored_state(spark, root)
    before_rows = before.collect()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the ledger write")

    # The next run writes its new state version, then stops before recording it.
    with monkeypatch.context() as m:
        m.setattr(ingest, "record_applied", stop)
        with pytest.raises(RuntimeError):
            ingest.wide_upsert_run(feed, manifest, root, max_extracts=40)
    after = ingest.stored_state(spark, root)
    assert sorted(map(tuple, after.collect()), key=str) == sorted(map(tuple, before_rows), key=str)
    while ingest.wide_upsert_run(feed, manifest, root, max_extracts=64):
        pass
    _same_multiset(ingest.read_wide_state(spark, root), reports.price_filled_wide(spark, sf001))


def test_a_batch_enters_the_ledger_as_one_file(spark, out_root):
    """A stop can then never leave half a batch recorded."""
    import glob

    from paneltide.plans.ingest import record_applied

    record_applied(spark.range(100).toDF("extract_id").repartition(4), "batch", f"{out_root}/ledger")
    assert len(glob.glob(f"{out_root}/ledger/part-*")) == 1


def test_a_second_call_resumes_and_applies_each_extract_once(spark, sf001, out_root):
    first = ingest.incremental_feed_ingest(spark, sf001, output_root=out_root).count()
    ledger = ingest.applied_extracts(spark, f"{out_root}/incremental_observations/_applied")
    batches = ledger.select("ingest_batch").distinct().count()
    assert ingest.incremental_feed_ingest(spark, sf001, output_root=out_root).count() == first
    ledger = ingest.applied_extracts(spark, f"{out_root}/incremental_observations/_applied")
    assert ledger.select("ingest_batch").distinct().count() == batches == 1


def test_a_failed_write_keeps_the_earlier_table(spark, out_root):
    save_table(spark.createDataFrame([(1,)], "a int"), "kept_table", f"{out_root}/t")
    with pytest.raises(Exception, match="made to fail"):
        failing = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("int").alias("a"))
        save_table(failing, "kept_table", f"{out_root}/t")
    assert [r.a for r in spark.table("kept_table").collect()] == [1]


def test_folded_batches_give_the_same_wide_table(spark, sf0001, out_root, monkeypatch):
    """Folds happen between runs, and one of them stops halfway."""
    monkeypatch.setattr(ingest, "FOLD_EVERY", 2)
    feed, manifest = load_feed(spark, sf0001), load_extracts(spark, sf0001)
    root, step = f"{out_root}/wide", -(-manifest.count() // 5)
    for _ in range(3):
        assert ingest.wide_upsert_run(feed, manifest, root, step)
    assert current_version(spark, f"{root}/folded") == 1
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        write = ingest.write_version

        def stop_at_the_state(df, place, number):
            if place.endswith("folded"):
                raise RuntimeError("stopped in a fold")
            return write(df, place, number)

        m.setattr(ingest, "write_version", stop_at_the_state)
        ingest.wide_upsert_run(feed, manifest, root, step)
    while ingest.wide_upsert_run(feed, manifest, root, step):
        pass
    assert current_version(spark, f"{root}/folded") == 2
    _same_multiset(ingest.read_wide_state(spark, root), reports.price_filled_wide(spark, sf0001))


def test_stored_profile_takes_in_new_extracts(spark, sf0001, out_root):
    exact = reports.feed_profile(spark, sf0001).first()
    cells = reports.cell_first_values(spark, sf0001).count()
    half = load_extracts(spark, sf0001).count() // 2 + 1
    for _ in range(2):  # the second call finds nothing new
        got = ingest.stored_feed_profile(spark, sf0001, out_root, max_extracts=half).first()
        assert got["rows"] == exact["rows"]
        for name, count in {"series": exact["distinct_series"], "areas": exact["distinct_areas"], "cells": cells}.items():
            assert got[f"distinct_{name}"] == pytest.approx(count, rel=0.03), name
