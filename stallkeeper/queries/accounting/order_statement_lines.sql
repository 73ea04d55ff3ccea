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
)
SELECT line_no, order_id, row_number() OVER statement AS position, entry_type, money AS amount, effect,
    sum(effect) OVER statement AS running_net
FROM effects
WINDOW statement AS (PARTITION BY order_id ORDER BY line_no)
