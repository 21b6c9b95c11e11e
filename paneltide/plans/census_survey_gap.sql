-- Census against survey colony counts per area-year having both.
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
firsts AS (
    SELECT area_code, year,
           arg_min(value, row_seq) FILTER (WHERE source_desc = 'SURVEY' AND value IS NOT NULL) AS survey_capacity,
           arg_min(value, row_seq) FILTER (WHERE source_desc = 'CENSUS' AND value IS NOT NULL) AS census_capacity
    FROM obs
    WHERE area_code IS NOT NULL AND short_desc = 'HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES'
    GROUP BY area_code, year
)
SELECT area_code, year, survey_capacity, census_capacity,
       census_capacity - survey_capacity AS difference,
       census_capacity / NULLIF(survey_capacity, 0) AS ratio
FROM firsts
WHERE survey_capacity IS NOT NULL AND census_capacity IS NOT NULL
