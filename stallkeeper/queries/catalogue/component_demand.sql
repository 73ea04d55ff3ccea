WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
),
parts AS (
    SELECT order_id, line_no, TRY_CAST(line ->> 'quantity' AS INT) AS ordered, unnest(components) AS part
    FROM lines JOIN shop_listings ON shop_sku = (line ->> 'offer_sku')
)
SELECT order_id, part.component_id AS component_id, sum(ordered::BIGINT * coalesce(part.quantity, 1))::BIGINT AS units,
    count(DISTINCT line_no) AS lines
FROM parts
WHERE ordered IS NOT NULL AND part.component_id IS NOT NULL
GROUP BY ALL
