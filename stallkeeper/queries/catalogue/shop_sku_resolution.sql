WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
)
SELECT order_id, line_no, line ->> 'offer_sku' AS offer_sku, TRY_CAST(line ->> 'quantity' AS INT) AS quantity,
    CASE WHEN shop_sku IS NULL THEN 'unknown' WHEN NOT is_active THEN 'inactive' ELSE 'active' END AS resolution,
    variant_id, internal_sku, base_product_id, model_name, brand
FROM lines LEFT JOIN shop_listings ON shop_sku = (line ->> 'offer_sku')
