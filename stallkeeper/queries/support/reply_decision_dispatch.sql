WITH turns AS (
    SELECT *, sent_at + INTERVAL 4 HOUR AS lapses_at, lead(sent_at) OVER by_time AS next_at,
        count(*) FILTER (sender_type = 'customer') OVER by_time AS asked
    FROM support_messages
    WHERE message_type <> 'auto_reply' AND sent_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY thread_id ORDER BY sent_at, message_id)
),
decisions AS (
    SELECT thread_id, template, min(lapses_at) AS due_at
    FROM (SELECT *, unnest([1, 2]) AS template FROM turns)
    WHERE sender_type = 'customer' AND asked >= template AND (next_at IS NULL OR next_at >= lapses_at)
        AND lapses_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY thread_id, template
),
threads AS (
    SELECT thread_id, count(*) FILTER (message_type = 'auto_reply') AS sent,
        arg_max(sender_type, message_id) FILTER (message_type <> 'auto_reply') AS last_sender,
        max(sent_at) FILTER (sender_type = 'customer') AS asked_at
    FROM support_messages
    GROUP BY thread_id
)
SELECT thread_id, template, due_at,
    CASE
        WHEN sent >= template THEN 'already_sent'
        WHEN last_sender <> 'customer' THEN 'answered'
        WHEN template > sent + 1 OR asked_at > TIMESTAMPTZ '2025-06-30 20:00:00+00' THEN 'deferred'
        ELSE 'sent'
    END AS outcome,
    CASE WHEN outcome = 'sent' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS sent_at
FROM decisions JOIN threads USING (thread_id)
