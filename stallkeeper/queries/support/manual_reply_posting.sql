WITH records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'reply_batch')
),
assessed AS (
    SELECT file_id, record_no, doc ->> 'thread_id' AS thread_id, coalesce(doc ->> 'sender_id', 'tech_01') AS sender_id,
        doc ->> 'body' AS body,
        CASE WHEN body IS NULL THEN 'no_body' WHEN stored IS NULL THEN 'unknown_thread' ELSE 'posted' END AS outcome,
        stored
    FROM records
    LEFT JOIN (SELECT thread_id AS id, count(*) AS stored FROM support_messages GROUP BY 1)
        ON id = (doc ->> 'thread_id')
)
SELECT * EXCLUDE (stored), CASE WHEN outcome = 'posted' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS sent_at,
    CASE WHEN outcome = 'posted'
        THEN stored + row_number() OVER (PARTITION BY thread_id, outcome ORDER BY file_id, record_no) END AS message_no
FROM assessed
