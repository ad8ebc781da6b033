WITH homes AS (
    SELECT full_name, state AS home FROM attach_user_location
    QUALIFY user_id = min(user_id) OVER (PARTITION BY full_name)
)
SELECT *, purchases / sum(purchases) OVER (PARTITION BY state) AS share
FROM (
    SELECT coalesce(home, 'unknown') AS state, category, count(*) AS purchases,
           count(DISTINCT full_name) AS buyers
    FROM explode_subscriptions LEFT JOIN homes USING (full_name)
    GROUP BY ALL
)
