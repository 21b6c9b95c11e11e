-- Every value of a feed cell with the time span in which it was current.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
),
trimmed AS (
    SELECT *, regexp_replace(replace(value_text, ',', ''), '^\s+|\s+$', '', 'g') AS t
    FROM feed
),
obs AS (
    SELECT load_time, row_seq, extract_id, source_desc, area_code, area_name, year, short_desc, value_text,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM trimmed
),
times AS (
    SELECT area_code, year, source_desc, short_desc, load_time, arg_max(value, row_seq) AS value
    FROM obs WHERE value IS NOT NULL AND area_code IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM times
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY area_code, year, source_desc, short_desc ORDER BY load_time)
)
SELECT area_code, year, source_desc, short_desc, row_number() OVER cell AS version, value,
       load_time AS valid_from, lead(load_time) OVER cell AS valid_to
FROM starts WINDOW cell AS (PARTITION BY area_code, year, source_desc, short_desc ORDER BY load_time)
