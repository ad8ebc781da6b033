SELECT message_id, sent_time, event_time,
       strftime(event_time, '%H:%M:%S %Y-%m-%d') AS time_text,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS iso_time,
       strftime(received_at, '%Y%m%d%H%M%S')::BIGINT AS received_time
FROM valid_events
