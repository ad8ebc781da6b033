SELECT user_id, full_name,
       CASE WHEN regexp_full_match(hex, '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}')
            THEN epoch_ms(TRY_CAST('0x' || hex[16:18] || hex[10:13] || hex[1:8] AS BIGINT) // 10000
                          + epoch_ms(TIMESTAMP '1582-10-15')) END AS joined
FROM (SELECT *, lower(time_of_creation) AS hex FROM user_profiles)
