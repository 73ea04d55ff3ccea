WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
),
sold AS (
    SELECT line ->> 'offer_sku' AS sold_sku, TRY_CAST(line ->> 'quantity' AS INT) AS quantity,
        TRY_CAST(doc ->> 'created_date' AS TIMESTAMPTZ) AS ordered_at
    FROM lines
    WHERE quantity > 0 AND order_id NOT IN (SELECT order_id FROM current WHERE status = 'cancelled')
),
stated AS (
    SELECT sku, stock AS stock_set, issued_at AS set_at
    FROM catalogue_commands
    WHERE command = 'offer' AND sku IS NOT NULL AND stock IS NOT NULL AND issued_at IS NOT NULL
    QUALIFY command_id = max(command_id) OVER (PARTITION BY sku)
)
SELECT sku, stock_set, set_at, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
    stock_set - units_ordered AS stock_left, stock_left < 0 AS oversold
FROM stated LEFT JOIN sold ON sold_sku = sku AND ordered_at > set_at
GROUP BY sku, stock_set, set_at
