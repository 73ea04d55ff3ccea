WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
),
effects AS (
    SELECT *, coalesce(CASE
        WHEN entry_type IN ('Order amount', 'Order amount tax') THEN money
        WHEN entry_type IN ('Commission refund', 'Commission tax refund') THEN abs(money)
        WHEN entry_type IN ('Commission', 'Commission tax', 'Order amount refund', 'Order amount tax refund')
            THEN -abs(money)
    END, 0) AS effect
    FROM ledger
    WHERE order_id NOT IN ('', '-')
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
),
nets AS (
    SELECT order_id, (sum(effect) * 100)::HUGEINT AS net FROM effects GROUP BY order_id
),
priced AS (
    SELECT order_id, line_no, coalesce(internal_sku, 'unknown') AS product,
        (TRY_CAST(line ->> 'price' AS DECIMAL(18, 2)) * 100)::HUGEINT AS price
    FROM lines LEFT JOIN shop_listings ON shop_sku = (line ->> 'offer_sku')
    WHERE price > 0
),
shares AS (
    SELECT *, coalesce(net * price // sum(price) OVER (PARTITION BY order_id), 0) AS share
    FROM nets LEFT JOIN priced USING (order_id)
),
spread AS (
    SELECT order_id, coalesce(product, 'unallocated') AS product, share + if(
        row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1, net - sum(share) OVER (PARTITION BY order_id), 0
    ) AS cents
    FROM shares
)
SELECT product, count(DISTINCT order_id) AS orders, sum(cents)::DECIMAL(18, 0) * 0.01 AS net_revenue
FROM spread
GROUP BY product
