-- Latest percent of colonies lost per area, and its change.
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
    SELECT row_seq, extract_id, source_desc, area_code, area_name, year, short_desc, value_text,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM trimmed
),
yearly AS (
    SELECT area_code, year, arg_min(value, row_seq) AS loss
    FROM obs
    WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL AND year <= 2023 AND value IS NOT NULL
      AND short_desc = 'HONEY, COLONIES - LOSS, MEASURED IN PCT OF COLONIES'
    GROUP BY area_code, year
),
placed AS (
    SELECT *, row_number() OVER later AS place, lead(year) OVER later AS previous_year, lead(loss) OVER later AS previous_loss
    FROM yearly WINDOW later AS (PARTITION BY area_code ORDER BY year DESC)
)
SELECT area_code, year AS latest_year, loss AS recent_pct_lost, previous_year, loss - previous_loss AS loss_change_pp
FROM placed WHERE place = 1
