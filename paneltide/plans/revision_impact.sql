-- Yearly figures under first and latest published values.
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
first_wide0 AS (
    SELECT area_code, year,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB' AND value IS NOT NULL) AS volume,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB / COLONY' AND value IS NOT NULL) AS unit_yield,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN $' AND value IS NOT NULL) AS revenue,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN $ / LB' AND value IS NOT NULL) AS price,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES' AND value IS NOT NULL) AS capacity,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB' AND value IS NOT NULL) AS cents
    FROM obs
    WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL
    GROUP BY area_code, year
),
first_wide AS (
    SELECT area_code, year, volume, unit_yield, revenue,
           price AS price_dollar,
           COALESCE(price, cents / 100.0) AS price,
           capacity,
           cents / 100.0 AS price_alt
    FROM first_wide0
    WHERE volume IS NOT NULL OR unit_yield IS NOT NULL OR revenue IS NOT NULL
       OR price IS NOT NULL OR capacity IS NOT NULL
),
first_panel AS (
    SELECT area_code, year, volume, unit_yield, revenue, price, capacity,
           volume / NULLIF(SUM(volume) OVER (PARTITION BY year), 0) AS share
    FROM first_wide
    WHERE volume IS NOT NULL AND year <= 2023
),
first_top AS (
    SELECT year, sum(volume) AS top FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY volume DESC, area_code) AS place FROM first_panel
    ) WHERE place <= 5 GROUP BY year
),
first_year AS (
    SELECT year, sum(volume) AS volume, sum(revenue) / NULLIF(sum(volume), 0) AS price, any_value(top) / NULLIF(sum(volume), 0) AS top5_share
    FROM first_panel JOIN first_top USING (year) GROUP BY year
),
latest_wide0 AS (
    SELECT area_code, year,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB' AND value IS NOT NULL) AS volume,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB / COLONY' AND value IS NOT NULL) AS unit_yield,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN $' AND value IS NOT NULL) AS revenue,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN $ / LB' AND value IS NOT NULL) AS price,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES' AND value IS NOT NULL) AS capacity,
           arg_max(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB' AND value IS NOT NULL) AS cents
    FROM obs
    WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL
    GROUP BY area_code, year
),
latest_wide AS (
    SELECT area_code, year, volume, unit_yield, revenue,
           price AS price_dollar,
           COALESCE(price, cents / 100.0) AS price,
           capacity,
           cents / 100.0 AS price_alt
    FROM latest_wide0
    WHERE volume IS NOT NULL OR unit_yield IS NOT NULL OR revenue IS NOT NULL
       OR price IS NOT NULL OR capacity IS NOT NULL
),
latest_panel AS (
    SELECT area_code, year, volume, unit_yield, revenue, price, capacity,
           volume / NULLIF(SUM(volume) OVER (PARTITION BY year), 0) AS share
    FROM latest_wide
    WHERE volume IS NOT NULL AND year <= 2023
),
latest_top AS (
    SELECT year, sum(volume) AS top FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY volume DESC, area_code) AS place FROM latest_panel
    ) WHERE place <= 5 GROUP BY year
),
latest_year AS (
    SELECT year, sum(volume) AS volume, sum(revenue) / NULLIF(sum(volume), 0) AS price, any_value(top) / NULLIF(sum(volume), 0) AS top5_share
    FROM latest_panel JOIN latest_top USING (year) GROUP BY year
),
revised AS (
    SELECT a.year, count(*) AS areas, count(*) FILTER (
        WHERE (a.volume, a.unit_yield, a.revenue, a.price, a.capacity) IS DISTINCT FROM (b.volume, b.unit_yield, b.revenue, b.price, b.capacity)
    ) AS revised_areas
    FROM first_panel a JOIN latest_panel b USING (area_code, year) GROUP BY a.year
)
SELECT r.year, areas, revised_areas, f.volume AS first_volume, l.volume AS latest_volume, f.price AS first_price,
       l.price AS latest_price, f.top5_share AS first_top5_share, l.top5_share AS latest_top5_share
FROM revised r JOIN first_year f USING (year) JOIN latest_year l USING (year)
