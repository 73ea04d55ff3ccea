WITH files AS (
    SELECT *, ',' AS sep, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
    FROM landed_files
    WHERE kind = 'ledger_csv'
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY file_id) = 1
),
split AS (
    SELECT file_id, kind, number - 1 AS record_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(sep || text, sep || '((?:"[^"]*"|[^"' || sep || '])*)', 1)
    ] AS cells
    FROM (SELECT file_id, kind, sep, unnest(texts) AS text, generate_subscripts(texts, 1) AS number FROM files)
),
combined AS (
    SELECT false AS from_file, order_id, entry_type, amount FROM ledger_entries
    UNION ALL
    SELECT true, cells[3], cells[8], cells[9] FROM split WHERE record_no > 0 AND len(cells) = 11
),
ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM combined
)
SELECT order_id, count(*) FILTER (NOT from_file) AS stored_entries, count(*) FILTER (from_file) AS file_entries,
    count(*) - count(money) AS bad_amounts,
    coalesce(sum(money) FILTER (entry_type = 'Order amount'), 0) AS selling_price,
    coalesce(sum(money) FILTER (entry_type = 'Order amount tax'), 0) AS taxes,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Commission'), 0)
        - coalesce(sum(abs(money)) FILTER (entry_type = 'Commission refund'), 0) AS commission,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Commission tax'), 0)
        - coalesce(sum(abs(money)) FILTER (entry_type = 'Commission tax refund'), 0) AS commission_tax,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Order amount refund'), 0) AS refunded_amount,
    coalesce(sum(abs(money)) FILTER (entry_type = 'Order amount tax refund'), 0) AS refunded_tax,
    selling_price + taxes - commission - commission_tax - refunded_amount - refunded_tax AS net_revenue,
    coalesce(sum(CASE
        WHEN entry_type IN ('Order amount', 'Order amount tax') THEN money
        WHEN entry_type IN ('Commission refund', 'Commission tax refund') THEN abs(money)
        WHEN entry_type IN ('Commission', 'Commission tax', 'Order amount refund', 'Order amount tax refund')
            THEN -abs(money)
    END) FILTER (from_file), 0) AS net_change
FROM ledger
WHERE order_id NOT IN ('', '-')
GROUP BY order_id
