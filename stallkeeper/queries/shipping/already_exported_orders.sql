WITH records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'manifest_history')
),
history AS (
    SELECT doc ->> 'Reference' AS order_number, count(*) AS history_rows,
        max(doc ->> 'Import_Timestamp') AS last_imported
    FROM records
    GROUP BY 1
)
SELECT order_number, count(*) AS export_rows, history_rows, last_imported,
    row_number() OVER (ORDER BY order_number) AS position
FROM order_export JOIN history USING (order_number)
WHERE order_number <> ''
GROUP BY order_number, history_rows, last_imported
