-- Manifest extracts against landed rows.
-- DuckDB SQL over the tables stat_feed, feed_extracts and series_catalog.
WITH landed AS (
    SELECT extract_id, COUNT(*) AS landed_rows, COUNT(DISTINCT row_seq) AS distinct_rows
    FROM stat_feed
    GROUP BY extract_id
)
SELECT e.extract_id,
       CAST(COALESCE(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(COALESCE(l.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       e.declared_rows,
       CASE WHEN e.declared_rows IS NULL THEN 'unknown'
            WHEN COALESCE(l.distinct_rows, 0) = e.declared_rows THEN 'complete'
            WHEN COALESCE(l.distinct_rows, 0) < e.declared_rows THEN 'short'
            ELSE 'over' END AS "check",
       COALESCE(l.landed_rows, 0) > COALESCE(l.distinct_rows, 0) AS repeated
FROM feed_extracts e
LEFT JOIN landed l USING (extract_id)
