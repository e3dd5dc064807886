-- Real tier or city changes per customer in the replayed history (DuckDB dialect).
WITH v AS (
    SELECT customer_id, valid_from, customer_tier, city,
           lag(customer_tier) OVER w AS old_customer_tier, lag(city) OVER w AS old_city,
           row_number() OVER w AS n
    FROM customer_tier_history_replay WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from AS changed_at, old_customer_tier,
       customer_tier AS new_customer_tier, old_city, city AS new_city
FROM v
WHERE n > 1 AND (old_customer_tier IS DISTINCT FROM customer_tier
                 OR old_city IS DISTINCT FROM city)
