-- First survey value of every catalogued series in panel units.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE agg_level_desc = 'STATE' AND year >= 2015
),
trimmed AS (
    SELECT *, regexp_replace(replace(value_text, ',', ''), '^\s+|\s+$', '', 'g') AS t
    FROM feed
),
obs AS (
    SELECT row_seq, extract_id, source_desc, area_code, area_name, year, short_desc, value_text,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM trimmed
)
SELECT area_code, year, series_label, measure, role, arg_min(value, row_seq) * any_value(to_panel_unit) AS value
FROM obs JOIN series_catalog ON short_desc = series_label
WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL AND year <= 2023 AND value IS NOT NULL
GROUP BY area_code, year, series_label, measure, role
