WITH threads AS (
    SELECT thread_id, last(sender_type ORDER BY message_id) FILTER (message_type <> 'auto_reply') AS last_sender,
        count(*) FILTER (message_type = 'auto_reply') AS auto_replies,
        count(*) FILTER (sender_type = 'customer') AS customer_messages,
        max(sent_at) FILTER (sender_type = 'customer') AS last_customer_at
    FROM support_messages
    GROUP BY thread_id
)
SELECT thread_id, auto_replies + 1 AS template, customer_messages, last_customer_at,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS sent_at
FROM threads
WHERE last_sender = 'customer' AND last_customer_at + INTERVAL 4 HOUR <= sent_at
    AND (auto_replies = 0 OR (auto_replies = 1 AND customer_messages >= 2))
