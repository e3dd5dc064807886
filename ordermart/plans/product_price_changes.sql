-- List-price and availability changes per product in the replayed history,
-- with the percentage price change (DuckDB dialect).
WITH v AS (
    SELECT product_id, valid_from, list_price, is_available,
           lag(list_price) OVER w AS old_list_price, lag(is_available) OVER w AS old_is_available,
           row_number() OVER w AS n
    FROM product_price_history_replay WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from AS changed_at, old_list_price, list_price AS new_list_price,
       old_is_available, is_available AS new_is_available,
       (CAST(list_price AS DOUBLE) - CAST(old_list_price AS DOUBLE))
           / nullif(CAST(old_list_price AS DOUBLE), 0) * 100 AS price_change_pct
FROM v
WHERE n > 1 AND (old_list_price IS DISTINCT FROM list_price
                 OR old_is_available IS DISTINCT FROM is_available)
