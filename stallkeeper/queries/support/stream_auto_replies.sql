WITH turns AS (
    SELECT *, sent_at + INTERVAL 4 HOUR AS lapses_at, lead(sent_at) OVER by_time AS next_at,
        count(*) FILTER (sender_type = 'customer') OVER by_time AS asked
    FROM support_messages
    WHERE message_type <> 'auto_reply' AND sent_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY thread_id ORDER BY sent_at, message_id)
)
SELECT thread_id, template, min(lapses_at) AS due_at, arg_min(message_id, lapses_at) AS message_id
FROM (SELECT *, unnest([1, 2]) AS template FROM turns)
WHERE sender_type = 'customer' AND asked >= template AND (next_at IS NULL OR next_at >= lapses_at)
    AND lapses_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY thread_id, template
