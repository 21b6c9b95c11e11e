-- The wide table without extracts that landed short or more than once.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH feed AS (
    SELECT *
    FROM stat_feed
    WHERE commodity_desc = 'HONEY' AND agg_level_desc = 'STATE' AND year >= 2015
      AND extract_id NOT IN (
          SELECT extract_id
          FROM feed_extracts LEFT JOIN (SELECT extract_id, COUNT(DISTINCT row_seq) AS landed FROM stat_feed GROUP BY extract_id) USING (extract_id)
          WHERE landings > 1 OR coalesce(landed, 0) < declared_rows)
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
)
SELECT area_code, year, volume, unit_yield, revenue, price, capacity, price_alt FROM wide
