-- Survey rows, areas and first and last load time per year.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
)
SELECT year, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT area_code) AS BIGINT) AS areas,
       timezone('UTC', MIN(load_time)) AS first_load, timezone('UTC', MAX(load_time)) AS last_load
FROM feed
WHERE source_desc = 'SURVEY'
GROUP BY year
