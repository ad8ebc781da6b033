SELECT row_number() OVER (ORDER BY full_name, joined, user_id)::INT AS position,
       user_id, full_name, joined, latitude, longitude
FROM attach_user_location WHERE active
QUALIFY position <= 100
