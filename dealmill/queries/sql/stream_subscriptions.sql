SELECT message_id, event ->> '$.name' AS full_name,
       try_strptime(event ->> '$.timestamp', '%Y%m%d%H%M%S') AS event_time,
       coalesce(event ->> '$.subscribed_to[*]', []) AS subscribed_to
FROM (
    SELECT message_id, TRY_CAST(payload AS JSON) AS event
    FROM topic_messages WHERE topic = 'user_subscription'
)
WHERE json_type(event, '$.name') = 'VARCHAR' AND full_name <> ''
  AND regexp_full_match((event -> '$.timestamp')::VARCHAR, '[0-9]{14}') AND event_time IS NOT NULL
