WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
),
sales AS (
    SELECT order_id, line ->> 'offer_sku' AS shop_sku, TRY_CAST(line ->> 'quantity' AS INT) AS quantity,
        TRY_CAST(line ->> 'price' AS DECIMAL(18, 2)) AS price
    FROM lines
    WHERE quantity > 0 AND price IS NOT NULL
),
totals AS (
    SELECT shop_sku, variant_id, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(price), 0) AS revenue
    FROM shop_listings LEFT JOIN sales USING (shop_sku)
    GROUP BY shop_sku, variant_id
)
SELECT *, revenue::DOUBLE / nullif(units, 0) AS average_price,
    units / nullif(sum(units) OVER (PARTITION BY variant_id), 0) AS unit_share,
    rank() OVER (PARTITION BY variant_id ORDER BY revenue DESC) AS revenue_rank
FROM totals
QUALIFY count(*) OVER (PARTITION BY variant_id) >= 2
