WITH ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
),
taxes AS (
    SELECT description,
        coalesce(strftime(try_strptime(replace(creation_date, '.', ''), '%b %d, %Y, %I:%M %p'), '%Y-%m'), 'unknown')
            AS month,
        CASE WHEN entry_type = 'Order amount tax' THEN money END AS product,
        CASE WHEN entry_type = 'Shipping tax' THEN money END AS shipping
    FROM ledger
    WHERE entry_type IN ('Order amount tax', 'Shipping tax')
)
SELECT coalesce(month, 'all') AS period,
    coalesce(sum(product) FILTER (description LIKE '%(GST)'), 0) AS gst_product,
    coalesce(sum(shipping) FILTER (description LIKE '%(GST)'), 0) AS gst_shipping,
    coalesce(sum(product) FILTER (description LIKE '%(HST)'), 0) AS hst_product,
    coalesce(sum(shipping) FILTER (description LIKE '%(HST)'), 0) AS hst_shipping,
    coalesce(sum(product) FILTER (description LIKE '%(QST)'), 0) AS qst_product,
    coalesce(sum(shipping) FILTER (description LIKE '%(QST)'), 0) AS qst_shipping,
    coalesce(sum(product) FILTER (description LIKE '%(EHF)'), 0) AS ehf_product,
    coalesce(sum(shipping) FILTER (description LIKE '%(EHF)'), 0) AS ehf_shipping,
    coalesce(sum(product) FILTER (description LIKE '%(PST)'), 0) AS pst_product,
    coalesce(sum(shipping) FILTER (description LIKE '%(PST)'), 0) AS pst_shipping,
    coalesce(sum(product), 0) AS total_product,
    coalesce(sum(shipping), 0) AS total_shipping
FROM taxes
GROUP BY ROLLUP (month)
