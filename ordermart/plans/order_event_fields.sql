-- Scalar fields of every order delivery as JSON text (DuckDB dialect).
WITH p AS (
    SELECT _loaded_at,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_orders
)
SELECT _loaded_at,
       json_extract_string(doc, '$.event_id') AS event_id,
       json_extract_string(doc, '$.event_type') AS event_type,
       json_extract_string(doc, '$.occurred_at') AS occurred_at,
       json_extract_string(doc, '$.customer.id') AS customer_id,
       json_extract_string(doc, '$.customer.name') AS customer_name,
       json_extract_string(doc, '$.customer.email') AS email,
       json_extract_string(doc, '$.customer.phone') AS phone,
       json_extract_string(doc, '$.customer.tier') AS customer_tier,
       json_extract_string(doc, '$.customer.address.city') AS city,
       json_extract_string(doc, '$.customer.address.country') AS country_code,
       json_extract_string(doc, '$.order.order_id') AS order_id,
       json_extract_string(doc, '$.order.channel') AS channel,
       json_extract_string(doc, '$.order.placed_at') AS order_date,
       json_extract_string(doc, '$.order.currency') AS currency_code,
       json_extract_string(doc, '$.order.total_amount') AS order_total,
       json_extract_string(doc, '$.order.payment.method') AS payment_method,
       json_extract_string(doc, '$.order.payment.status') AS payment_status,
       json_extract_string(doc, '$.metadata.is_test_event') AS is_test_event
FROM p
