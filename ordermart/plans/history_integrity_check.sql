-- Keys of the replayed histories with several open versions or overlapping
-- validity intervals, counted with a sweep over start and end instants
-- (DuckDB dialect).
WITH h AS (
    SELECT 'customer' AS history, customer_id AS key, valid_from, valid_to
    FROM customer_tier_history_replay
    UNION ALL
    SELECT 'product', product_id, valid_from, valid_to FROM product_price_history_replay
),
opens AS (
    SELECT history, key, 'open' AS problem, count(*) AS violations
    FROM h WHERE valid_to IS NULL GROUP BY history, key HAVING count(*) > 1
),
events AS (
    SELECT history, key, valid_from AS t, 1 AS kind FROM h
    UNION ALL
    SELECT history, key, valid_to, -1 FROM h WHERE valid_to IS NOT NULL
),
swept AS (
    SELECT *, coalesce(sum(kind) OVER (PARTITION BY history, key ORDER BY t, kind
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS active_before
    FROM events
),
overlapping AS (
    SELECT history, key, 'overlap' AS problem, CAST(sum(active_before) AS BIGINT) AS violations
    FROM swept WHERE kind = 1 GROUP BY history, key HAVING sum(active_before) > 0
)
SELECT * FROM opens UNION ALL SELECT * FROM overlapping
