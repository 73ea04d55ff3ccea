WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
),
running AS (
    SELECT line_no, sum(coalesce(money, 0)) OVER (ORDER BY line_no) AS so_far,
        TRY_CAST(regexp_extract(trim(translate(balance, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
            AS DECIMAL(18, 2)) AS printed
    FROM ledger
)
SELECT line_no, lag(line_no) OVER ledger_order AS previous_line_no,
    lag(printed - so_far) OVER ledger_order + so_far AS expected, printed, printed - expected AS difference
FROM running
WHERE printed IS NOT NULL
WINDOW ledger_order AS (ORDER BY line_no)
QUALIFY difference <> 0
