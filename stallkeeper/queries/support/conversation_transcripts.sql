SELECT message_id, thread_id,
    row_number() OVER (PARTITION BY thread_id ORDER BY sent_at NULLS LAST, message_id) AS position,
    sender_type, sender_id, body, strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS sent_at_iso
FROM support_messages
