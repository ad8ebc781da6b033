SELECT * FROM (
    SELECT message_id, generate_subscripts(subscribed_to, 1)::INT AS slot, full_name, event_time,
           unnest(subscribed_to) AS category
    FROM valid_events
)
WHERE category <> ''
