-- Count, minimum and maximum of the raw cents-per-pound survey price.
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
)
SELECT CAST(COUNT(value) AS BIGINT) AS values, MIN(value) AS min_value, MAX(value) AS max_value
FROM obs
WHERE source_desc = 'SURVEY' AND short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB'
