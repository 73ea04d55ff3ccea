WITH records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.data[*]' AS items FROM landed_files WHERE kind = 'transactions_page')
),
transactions AS (
    SELECT * FROM records
    WHERE (doc ->> 'id') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY doc ->> 'id'
        ORDER BY TRY_CAST(doc ->> 'last_updated' AS TIMESTAMPTZ) DESC NULLS LAST, file_id DESC, record_no DESC
    ) = 1
),
booked AS (
    SELECT doc ->> '$.entities.order.id' AS order_id, doc ->> 'type' AS code,
        TRY_CAST(doc ->> 'amount' AS DECIMAL(18, 2)) AS money
    FROM transactions
)
SELECT order_id, count(*) AS transactions,
    count(*) - count(*) FILTER (regexp_full_match(code, '(REFUND_)?(ORDER_AMOUNT(_TAX)?|COMMISSION_(FEE|VAT))'))
        AS unmapped,
    coalesce(sum(money) FILTER (code = 'ORDER_AMOUNT'), 0) AS selling_price,
    coalesce(sum(money) FILTER (code = 'ORDER_AMOUNT_TAX'), 0) AS taxes,
    coalesce(sum(abs(money)) FILTER (code = 'COMMISSION_FEE'), 0)
        - coalesce(sum(abs(money)) FILTER (code = 'REFUND_COMMISSION_FEE'), 0) AS commission,
    coalesce(sum(abs(money)) FILTER (code = 'COMMISSION_VAT'), 0)
        - coalesce(sum(abs(money)) FILTER (code = 'REFUND_COMMISSION_VAT'), 0) AS commission_tax,
    coalesce(sum(abs(money)) FILTER (code = 'REFUND_ORDER_AMOUNT'), 0) AS refunded_amount,
    coalesce(sum(abs(money)) FILTER (code = 'REFUND_ORDER_AMOUNT_TAX'), 0) AS refunded_tax,
    selling_price + taxes - commission - commission_tax - refunded_amount - refunded_tax AS net_revenue
FROM booked
WHERE order_id NOT IN ('', '-')
GROUP BY order_id
