-- Product history of one change run per day from 2024-07-01 to 2025-07-31 at
-- the next midnight (DuckDB dialect), over product_deliveries.
WITH daily AS (
    SELECT *, greatest(CAST(_loaded_at AS DATE), DATE '2024-07-01') AS day
    FROM product_deliveries WHERE _loaded_at < TIMESTAMPTZ '2025-08-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id,
                                            greatest(CAST(_loaded_at AS DATE), DATE '2024-07-01')
                               ORDER BY _loaded_at DESC, data DESC) = 1
),
marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR lag(list_price) OVER w IS DISTINCT FROM list_price
           OR lag(is_available) OVER w IS DISTINCT FROM is_available AS starts
    FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY day)
),
versions AS (
    SELECT product_id, list_price, is_available, _loaded_at,
           CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS valid_from
    FROM marked WHERE starts
)
SELECT product_id, list_price, is_available, _loaded_at,
       md5(product_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       valid_from AS updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM versions
