SELECT row_number() OVER (ORDER BY label)::INT AS position, label
FROM (SELECT DISTINCT label FROM categories WHERE label IS NOT NULL)
