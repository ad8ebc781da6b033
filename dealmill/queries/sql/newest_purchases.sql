-- The purchase timeline without its comment, whose phrase is picked by a hash.
SELECT row_number() OVER (ORDER BY event_time DESC, full_name)::INT AS position,
       full_name, time_text, categories_text
FROM logged_purchases JOIN describe_purchases USING (message_id, full_name)
WHERE event_time > (SELECT max(event_time) FROM valid_events) - INTERVAL 30 SECOND
QUALIFY position <= 15
