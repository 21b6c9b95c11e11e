-- Change in pooled yield, split by cause.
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
reported AS (SELECT area_code, year, volume, capacity, volume / capacity AS y FROM panel WHERE capacity > 0),
pooled AS (SELECT year, sum(volume) / sum(capacity) AS y FROM reported GROUP BY year),
both_years AS (
    SELECT b.year, a.y AS y0, b.y AS y1,
           a.capacity / sum(a.capacity) OVER (PARTITION BY b.year) AS w0,
           b.capacity / sum(b.capacity) OVER (PARTITION BY b.year) AS w1
    FROM reported a JOIN reported b ON a.area_code = b.area_code AND b.year = a.year + 1
),
parts AS (
    SELECT year, sum((w0 + w1) / 2 * (y1 - y0)) AS within, sum((w1 - w0) * (y0 + y1) / 2) AS shift
    FROM both_years GROUP BY year
)
SELECT q.year, p.y AS previous_yield, q.y AS pooled_yield, q.y - p.y AS change,
       coalesce(within, 0) AS within, coalesce(shift, 0) AS shift,
       q.y - p.y - coalesce(within, 0) - coalesce(shift, 0) AS turnover
FROM pooled p JOIN pooled q ON q.year = p.year + 1 LEFT JOIN parts ON parts.year = q.year
