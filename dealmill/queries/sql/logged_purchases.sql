SELECT *, coalesce(array_to_string(mentioned, ' '), '') AS purchased FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY full_name, event_time ORDER BY received_at DESC, message_id DESC) = 1
