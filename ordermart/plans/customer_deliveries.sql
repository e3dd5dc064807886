-- Tier and city of every order delivery with a customer id (DuckDB dialect),
-- the input of the customer history statements.
WITH parsed AS (
    SELECT _loaded_at, data,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_orders
)
SELECT trim(json_extract_string(doc, '$.customer.id'), ' ') AS customer_id,
       coalesce(array_to_string(list_transform(
           string_split(lower(json_extract_string(doc, '$.customer.tier')), ' '),
           lambda w: upper(w[1]) || w[2:]), ' '), 'Standard') AS customer_tier,
       array_to_string(list_transform(
           string_split(lower(json_extract_string(doc, '$.customer.address.city')), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS city,
       _loaded_at, data
FROM parsed
WHERE trim(json_extract_string(doc, '$.customer.id'), ' ') IS NOT NULL
