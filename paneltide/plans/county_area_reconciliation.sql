-- Counties' sums against their area's published totals.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH county_feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'COUNTY' AND year >= 2015
),
county_trimmed AS (
    SELECT *, regexp_replace(replace(value_text, ',', ''), '^\s+|\s+$', '', 'g') AS t
    FROM county_feed
),
county_obs AS (
    SELECT row_seq, extract_id, source_desc, area_code, county_name, area_name, year, short_desc, value_text,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM county_trimmed
),
county_wide0 AS (
    SELECT area_code, county_name, year,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB' AND value IS NOT NULL) AS volume,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB / COLONY' AND value IS NOT NULL) AS unit_yield,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN $' AND value IS NOT NULL) AS revenue,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN $ / LB' AND value IS NOT NULL) AS price,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES' AND value IS NOT NULL) AS capacity,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB' AND value IS NOT NULL) AS cents
    FROM county_obs
    WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL AND county_name IS NOT NULL
    GROUP BY area_code, county_name, year
),
county_wide AS (
    SELECT area_code, county_name, year, volume, unit_yield, revenue,
           price AS price_dollar,
           COALESCE(price, cents / 100.0) AS price,
           capacity,
           cents / 100.0 AS price_alt
    FROM county_wide0
    WHERE volume IS NOT NULL OR unit_yield IS NOT NULL OR revenue IS NOT NULL
       OR price IS NOT NULL OR capacity IS NOT NULL
),
county_panel AS (
    SELECT area_code, county_name, year, volume, unit_yield, revenue, price, capacity,
           volume / NULLIF(SUM(volume) OVER (PARTITION BY area_code, year), 0) AS share
    FROM county_wide
    WHERE volume IS NOT NULL AND year <= 2023
),
feed AS (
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
wide0 AS (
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
wide AS (
    SELECT area_code, year, volume, unit_yield, revenue,
           price AS price_dollar,
           COALESCE(price, cents / 100.0) AS price,
           capacity,
           cents / 100.0 AS price_alt
    FROM wide0
    WHERE volume IS NOT NULL OR unit_yield IS NOT NULL OR revenue IS NOT NULL
       OR price IS NOT NULL OR capacity IS NOT NULL
),
panel AS (
    SELECT area_code, year, volume, unit_yield, revenue, price, capacity,
           volume / NULLIF(SUM(volume) OVER (PARTITION BY year), 0) AS share
    FROM wide
    WHERE volume IS NOT NULL AND year <= 2023
)
, sums AS (
    SELECT area_code, year, count(*) AS counties, sum(volume) AS county_volume, sum(capacity) AS county_capacity
    FROM county_panel GROUP BY area_code, year
)
SELECT s.area_code, s.year, counties, county_volume, p.volume AS area_volume, county_volume / NULLIF(p.volume, 0) AS volume_coverage,
       county_capacity, p.capacity AS area_capacity, county_capacity / NULLIF(p.capacity, 0) AS capacity_coverage
FROM sums s LEFT JOIN panel p ON p.area_code = s.area_code AND p.year = s.year
