SELECT label, category, id FROM current_deals JOIN categories ON slug = category
WHERE label IS NOT NULL
