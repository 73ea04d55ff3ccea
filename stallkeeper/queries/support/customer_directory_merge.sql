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
senders AS (
    SELECT sender_id, firstname, lastname, email, false AS is_new, [message_id] AS place
    FROM support_messages
    WHERE message_type <> 'auto_reply' AND sender_id <> ''
    UNION ALL
    SELECT sender_id, message ->> '$.from.firstname', message ->> '$.from.lastname', message ->> '$.from.email', true,
        [file_id, thread_no, message_no]
    FROM feed
)
SELECT sender_id AS customer_id, firstname, lastname, email, is_new
FROM senders
QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY is_new, place) = 1
