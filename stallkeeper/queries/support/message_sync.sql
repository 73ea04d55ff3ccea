WITH records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.data[*]' AS items FROM landed_files WHERE kind = 'threads_page')
),
entries AS (
    SELECT file_id, record_no AS thread_no, doc, unnest(doc -> '$.messages[*]') AS message,
        generate_subscripts(doc -> '$.messages[*]', 1) AS message_no
    FROM records
),
feed AS (
    SELECT file_id, thread_no, message_no, doc ->> 'id' AS thread_id, doc ->> '$.entities[0].id' AS order_id,
        doc ->> '$.topic.value' AS subject, message ->> 'id' AS external_message_id,
        message ->> '$.from.id' AS sender_id, coalesce(lower(message ->> '$.from.type'), 'customer') AS sender_type,
        TRY_CAST(message ->> 'date_created' AS TIMESTAMPTZ) AS sent_at, message ->> 'body' AS body, message
    FROM entries
    WHERE (message ->> '$.from.id') <> ''
),
added AS (
    SELECT * FROM feed ANTI JOIN support_messages USING (external_message_id)
    WHERE body IS NOT NULL AND thread_id <> '' AND external_message_id <> ''
    QUALIFY row_number() OVER (PARTITION BY external_message_id ORDER BY file_id, thread_no, message_no) = 1
),
processed AS (
    SELECT thread_id, sender_id, order_id, subject, sent_at, sender_type, message_type, [0, message_id] AS place
    FROM support_messages
    UNION ALL
    SELECT thread_id, sender_id, order_id, subject, sent_at, sender_type, 'manual', [1, file_id, thread_no, message_no]
    FROM added
)
SELECT thread_id, first(sender_id ORDER BY place) AS customer_id, first(order_id ORDER BY place) AS order_id,
    first(subject ORDER BY place) AS subject, last(sent_at ORDER BY place) AS last_message_at,
    if(last(sender_type ORDER BY place) FILTER (message_type <> 'auto_reply') = 'customer', 'unread', 'read') AS status,
    count(*) AS messages, count(*) FILTER (place[1] = 1) AS new_messages
FROM processed
GROUP BY thread_id
