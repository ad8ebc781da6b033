SELECT DISTINCT * FROM (
    SELECT * REPLACE (try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ') AS expires_at,
                      try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
                      try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at)
    FROM drop_incomplete_rows
    WHERE regexp_full_match(COLUMNS('_at$'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
)
WHERE COLUMNS('_at$') IS NOT NULL
