-- Feed rows by collection method and year, zero-filled.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
),
sources AS (SELECT DISTINCT source_desc FROM feed),
years AS (SELECT DISTINCT year FROM feed),
counts AS (SELECT source_desc, year, COUNT(*) AS n FROM feed GROUP BY source_desc, year)
SELECT s.source_desc, y.year, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM sources s CROSS JOIN years y
LEFT JOIN counts c ON c.source_desc = s.source_desc AND c.year = y.year
