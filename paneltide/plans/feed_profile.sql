-- Row count and exact distinct series, areas and years of the target feed slice.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT short_desc) AS BIGINT) AS distinct_series,
       CAST(COUNT(DISTINCT area_code) AS BIGINT) AS distinct_areas,
       CAST(COUNT(DISTINCT year) AS BIGINT) AS distinct_years
FROM feed
