WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
ordered AS (
    SELECT order_id,
        coalesce(list_sum([TRY_CAST(line ->> 'price' AS DECIMAL(18, 2))
            FOR line IN json_extract(doc, '$.order_lines[*]')]), 0)
            AS ordered
    FROM docs
),
booked AS (
    SELECT order_id, coalesce(sum(money), 0) AS booked, count(*) AS bookings
    FROM ledger
    WHERE entry_type = 'Order amount' AND order_id NOT IN ('', '-')
    GROUP BY order_id
)
SELECT order_id, ordered, booked, coalesce(bookings, 0) AS bookings, booked - ordered AS difference,
    CASE
        WHEN ordered IS NULL THEN 'unknown_order'
        WHEN booked IS NULL THEN 'not_booked'
        WHEN difference = 0 THEN 'match'
        WHEN difference > 0 THEN 'over'
        ELSE 'under'
    END AS verdict
FROM ordered FULL JOIN booked USING (order_id)
