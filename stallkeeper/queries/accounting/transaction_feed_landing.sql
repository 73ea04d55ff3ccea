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
)
SELECT doc ->> 'id' AS transaction_id, doc ->> 'type' AS transaction_type,
    TRY_CAST(doc ->> 'amount' AS DECIMAL(18, 2)) AS amount, doc ->> 'payment_state' AS payment_state,
    TRY_CAST(doc ->> 'date_created' AS TIMESTAMPTZ) AS created_at, doc ->> '$.entities.order.id' AS order_id,
    doc ->> '$.entities.order_line.id' AS order_line_id, doc ->> '$.entities.order_tax.code' AS tax_code
FROM transactions
WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
