WITH files AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
        CASE WHEN kind = 'orders_page' THEN doc -> 'orders' WHEN kind LIKE '%page' THEN doc -> 'data' ELSE doc END
            AS items
    FROM landed_files
    WHERE kind IN (
        'orders_page', 'transactions_page', 'threads_page', 'pending_orders', 'accepted_log', 'label_log',
        'manifest_history', 'reply_batch'
    )
)
SELECT file_id, kind,
    CASE
        WHEN regexp_full_match(concat(body), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'corrupt'
        WHEN json_type(items) = 'ARRAY' THEN 'ok'
        ELSE 'wrong_shape'
    END AS verdict,
    if(verdict = 'ok', json_array_length(items), 0)::INT AS records,
    CASE WHEN body IS NOT NULL THEN nullif(min(file_id) OVER (PARTITION BY kind, body), file_id) END AS copy_of
FROM files
