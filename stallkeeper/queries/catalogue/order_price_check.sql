WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
),
sold AS (
    SELECT order_id, line_no, line ->> 'offer_sku' AS sku, TRY_CAST(line ->> 'price_unit' AS DECIMAL(18, 2)) AS paid,
        TRY_CAST(doc ->> 'created_date' AS TIMESTAMPTZ) AS ordered_at
    FROM lines
),
offers AS (
    SELECT * FROM catalogue_commands WHERE command = 'offer' AND price IS NOT NULL
)
SELECT order_id, line_no, sold.sku, paid, command_id, price AS offered,
    CASE
        WHEN price IS NULL THEN 'no_offer'
        WHEN paid IS NULL THEN 'no_price'
        WHEN paid = price THEN 'match'
        WHEN paid > price THEN 'paid_more'
        ELSE 'paid_less'
    END AS verdict
FROM sold LEFT JOIN offers ON offers.sku = sold.sku AND issued_at <= ordered_at
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY issued_at DESC, command_id DESC) = 1
