-- Chart inputs per summarised area.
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
),
summary0 AS (
    SELECT area_code,
           COUNT(unit_yield) AS periods_reported,
           AVG(unit_yield) AS mean_yield,
           STDDEV_SAMP(unit_yield) AS sd_yield,
           AVG(volume) AS mean_volume,
           AVG(price) AS mean_price,
           CASE WHEN AVG(unit_yield) <> 0 THEN STDDEV_SAMP(unit_yield) / AVG(unit_yield) END AS cv_yield,
           CASE WHEN regr_count(unit_yield, year) >= 5 AND regr_sxx(unit_yield, year) > 0
                THEN regr_slope(unit_yield, year) END AS yield_slope
    FROM panel
    GROUP BY area_code
    HAVING COUNT(unit_yield) >= 7
),
summary AS (
    SELECT area_code, CAST(periods_reported AS BIGINT) AS periods_reported, mean_yield, sd_yield,
           mean_volume, mean_price, cv_yield,
           mean_volume / NULLIF(SUM(mean_volume) OVER (), 0) AS share,
           yield_slope
    FROM summary0
)
SELECT area_code, mean_yield, cv_yield, share,
       sqrt(share / NULLIF((SELECT MAX(share) FROM summary), 0)) AS size,
       CASE WHEN mean_price IS NOT NULL
            THEN greatest(0.0, least(1.0, (mean_price - 1.90) / (3.55 - 1.90))) END AS price_pos,
       share > 0.02 AS labelled
FROM summary
