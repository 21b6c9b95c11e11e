"""Published CSV extracts are read by column name, in extract and line order. All rows here are made up."""

from __future__ import annotations

import pytest
from paneltide.schemas import PANEL_SERIES
from paneltide.sources.published_csv import MissingColumns, files_by_header, read_published_csv

VOLUME, YIELD = PANEL_SERIES["volume"], PANEL_SERIES["unit_yield"]


def _write(folder, name, columns, *rows):
    quoted = lambda x: '"' + str(x).replace('"', '""') + '"' if x != "" else ""
    lines = [",".join(columns), *[",".join(quoted(r[c]) for c in columns) for r in rows]]
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def _row(extract, label, value, **more):
    row = dict(extract_id=extract, source_desc="SURVEY", commodity_desc="HONEY", agg_level_desc="STATE")
    return row | dict(area_code=" A ", area_name='The "A", area\nnorth', year=2020, short_desc=label, value_text=value) | more


def test_small_files_are_not_searched_line_by_line(spark, tmp_path):
    """Their headers alone group them, whatever ends their lines; an empty file is left out."""
    columns = list(_row(1, VOLUME, "1"))
    _write(tmp_path, "a.csv", columns, _row(1, VOLUME, "1", area_name="north"))
    _write(tmp_path, "b.csv", columns, _row(2, VOLUME, "2"))
    (tmp_path / "c.csv").write_bytes((tmp_path / "a.csv").read_bytes().replace(b"\n", b"\r\n"))
    (tmp_path / "d.csv").touch()
    groups = files_by_header(spark, str(tmp_path))
    assert [[f[-5:] for f in files] for files in groups.values()] == [["a.csv", "b.csv", "c.csv"]]
    assert sorted(r.value_text for r in read_published_csv(spark, str(tmp_path)).collect()) == ["1", "1", "2"]


def test_a_file_without_a_needed_column_stops_the_read(spark, tmp_path):
    columns = [c for c in _row(1, VOLUME, "1") if c != "value_text"]
    _write(tmp_path, "a.csv", columns, _row(1, VOLUME, "1"))
    with pytest.raises(MissingColumns, match="value_text"):
        read_published_csv(spark, str(tmp_path))
