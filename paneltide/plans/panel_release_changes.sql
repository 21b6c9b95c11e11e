-- Area-years that each landing year added to the panel or changed.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed JOIN (SELECT DISTINCT extract_id, year(landed_at) AS landed_year FROM feed_extracts) USING (extract_id)
         JOIN (SELECT DISTINCT year(landed_at) AS as_of_year FROM feed_extracts) ON landed_year <= as_of_year
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
),
trimmed AS (
    SELECT *, regexp_replace(replace(value_text, ',', ''), '^\s+|\s+$', '', 'g') AS t
    FROM feed
),
obs AS (
    SELECT as_of_year, row_seq, extract_id, source_desc, area_code, area_name, year, short_desc, value_text,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS value
    FROM trimmed
),
wide0 AS (
    SELECT as_of_year, area_code, year,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB' AND value IS NOT NULL) AS volume,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN LB / COLONY' AND value IS NOT NULL) AS unit_yield,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - OUTPUT, MEASURED IN $' AND value IS NOT NULL) AS revenue,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN $ / LB' AND value IS NOT NULL) AS price,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES' AND value IS NOT NULL) AS capacity,
           arg_min(value, row_seq) FILTER (WHERE short_desc = 'HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB' AND value IS NOT NULL) AS cents
    FROM obs
    WHERE source_desc = 'SURVEY' AND area_code IS NOT NULL
    GROUP BY as_of_year, area_code, year
),
wide AS (
    SELECT as_of_year, area_code, year, volume, unit_yield, revenue,
           price AS price_dollar,
           COALESCE(price, cents / 100.0) AS price,
           capacity,
           cents / 100.0 AS price_alt
    FROM wide0
    WHERE volume IS NOT NULL OR unit_yield IS NOT NULL OR revenue IS NOT NULL
       OR price IS NOT NULL OR capacity IS NOT NULL
),
panel AS (
    SELECT as_of_year, area_code, year, volume, unit_yield, revenue, price, capacity,
           volume / NULLIF(SUM(volume) OVER (PARTITION BY as_of_year, year), 0) AS share
    FROM wide
    WHERE volume IS NOT NULL
),
compared AS (
    SELECT *, {'v': volume, 'y': unit_yield, 'r': revenue, 'p': price, 'c': capacity} AS now,
           lag(now) OVER (PARTITION BY area_code, year ORDER BY as_of_year) AS before
    FROM panel WHERE year <= 2023
)
SELECT as_of_year, area_code, year, CASE WHEN before IS NULL THEN 'added' ELSE 'changed' END AS change,
       volume, unit_yield, revenue, price, capacity
FROM compared WHERE before IS NULL OR now IS DISTINCT FROM before
