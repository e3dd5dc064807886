-- Order deliveries whose payload is not one valid JSON object (DuckDB dialect).
SELECT _loaded_at, _source, data FROM raw_orders
WHERE NOT CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END
