-- Customer history of one timestamp run per load day from 2024-07-01 to
-- 2025-07-31 (DuckDB dialect): one version per customer and day with
-- deliveries, from that day's latest delivery, over customer_deliveries.
WITH daily AS (
    SELECT *, greatest(CAST(_loaded_at AS DATE), DATE '2024-07-01') AS day
    FROM customer_deliveries WHERE _loaded_at < TIMESTAMPTZ '2025-08-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY customer_id,
                                            greatest(CAST(_loaded_at AS DATE), DATE '2024-07-01')
                               ORDER BY _loaded_at DESC, data DESC) = 1
)
SELECT customer_id, customer_tier, city, _loaded_at,
       md5(customer_id || '|' || strftime(_loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       _loaded_at AS updated_at, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
FROM daily
