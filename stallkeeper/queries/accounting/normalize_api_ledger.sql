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
typed AS (
    SELECT doc, TRY_CAST(doc ->> 'date_created' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created,
        TRY_CAST(doc ->> 'amount' AS DECIMAL(18, 2)) AS money, TRY_CAST(doc ->> 'balance' AS DECIMAL(18, 2)) AS held,
        CASE regexp_replace(doc ->> 'type', '^REFUND_', '')
            WHEN 'ORDER_AMOUNT' THEN 'Order amount'
            WHEN 'ORDER_AMOUNT_TAX' THEN 'Order amount tax'
            WHEN 'COMMISSION_FEE' THEN 'Commission'
            WHEN 'COMMISSION_VAT' THEN 'Commission tax'
        END || if(starts_with(doc ->> 'type', 'REFUND_'), ' refund', '') AS mapped,
        coalesce(mapped, concat('Unmapped: ', doc ->> 'type')) AS entry_type
    FROM transactions
)
SELECT strftime(created, '%b %-d, %Y, %-I:%M ') || if(hour(created) < 12, 'a.m.', 'p.m.') AS creation_date,
    '-' AS billing_cycle_date, coalesce(nullif(doc ->> '$.entities.order.id', ''), '-') AS order_id,
    doc ->> '$.entities.order_line.id' AS order_ref, doc ->> 'id' AS document_id, '-' AS quantity,
    concat(entry_type, ' (' || (doc ->> '$.entities.order_tax.code') || ')') AS description, entry_type,
    if(money < 0, '-$', '$') || abs(money) AS amount, doc ->> 'payment_state' AS payment_status,
    if(held < 0, '-$', '$') || abs(held) AS balance
FROM typed
