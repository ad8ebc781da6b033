WITH locations AS (
    SELECT * FROM zip_locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY line_no = min(line_no) OVER (PARTITION BY zipcodes)
)
SELECT profiles.*, joined, latitude, longitude, state, zipcodes IS NOT NULL AS active
FROM user_profiles AS profiles
JOIN user_join_times USING (user_id)
LEFT JOIN locations ON zipcodes = zip_code
WHERE profiles.full_name <> '' AND joined IS NOT NULL
