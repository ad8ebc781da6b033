SELECT DISTINCT sha256(description) AS content_key, description AS content
FROM wide_deals WHERE description IS NOT NULL
