WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
),
sorted AS (
    SELECT money, if(billing_cycle_date NOT IN ('', '-'), billing_cycle_date, 'unbilled') AS cycle,
        CASE WHEN entry_type = 'Payment' THEN 'payout' WHEN order_id NOT IN ('', '-') THEN 'order' ELSE 'other' END
            AS sort
    FROM ledger
)
SELECT cycle, count(*) AS entries, count(*) - count(money) AS bad_amounts,
    coalesce(sum(money) FILTER (sort = 'order'), 0) AS order_activity,
    coalesce(sum(money) FILTER (sort = 'other'), 0) AS other_charges,
    -coalesce(sum(money) FILTER (sort = 'payout'), 0) AS paid_out,
    order_activity + other_charges - paid_out AS held_back,
    held_back = 0 AS settled
FROM sorted
GROUP BY cycle
