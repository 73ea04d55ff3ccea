WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
)
SELECT order_id, count(*) AS entries, count(*) - count(money) AS bad_amounts,
    coalesce(sum(money) FILTER (entry_type = 'Order amount'), 0) AS selling_price,
    coalesce(sum(money) FILTER (entry_type = 'Order amount tax'), 0) AS taxes,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Commission'), 0)
        - coalesce(sum(abs(money)) FILTER (entry_type = 'Commission refund'), 0) AS commission,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Commission tax'), 0)
        - coalesce(sum(abs(money)) FILTER (entry_type = 'Commission tax refund'), 0) AS commission_tax,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Order amount refund'), 0) AS refunded_amount,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Order amount tax refund'), 0) AS refunded_tax,
    selling_price + taxes - commission - commission_tax - refunded_amount - refunded_tax AS net_revenue
FROM ledger
WHERE order_id NOT IN ('', '-')
GROUP BY order_id
