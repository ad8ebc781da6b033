SELECT row_number() OVER (ORDER BY row_time DESC, mentions DESC, subject)::INT AS position,
       strftime(row_time, '%H:%M:%S %Y-%m-%d') AS time_text, subject AS category,
       coalesce(label, subject) AS label, mentions
FROM live_rows LEFT JOIN categories ON slug = subject
WHERE kind = 'trend'
QUALIFY position <= 10
