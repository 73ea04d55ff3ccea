WITH turns AS (
    SELECT *, count(*) FILTER (sender_type = 'technician') OVER by_time AS answers,
        lead(sent_at) OVER by_time AS next_at, lead(sender_id) OVER by_time AS next_by
    FROM support_messages
    WHERE sent_at IS NOT NULL AND sender_type IN ('customer', 'technician') AND message_type <> 'auto_reply'
    WINDOW by_time AS (PARTITION BY thread_id ORDER BY sent_at, message_id)
)
SELECT first(message_id ORDER BY sent_at, message_id) AS first_message_id, thread_id, min(sent_at) AS asked_at,
    count(*) AS customer_messages, last(next_at ORDER BY sent_at, message_id) AS answered_at,
    last(next_by ORDER BY sent_at, message_id) AS answered_by,
    greatest((epoch_us(coalesce(answered_at, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(asked_at)) // 1000000, 0)
        AS wait_seconds,
    wait_seconds >= 14400 AS overdue
FROM turns
WHERE sender_type = 'customer'
GROUP BY thread_id, answers
