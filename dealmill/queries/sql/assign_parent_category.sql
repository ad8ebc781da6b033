SELECT message_id, id, parent_slug AS category, sub_category
FROM wide_deals JOIN categories ON slug = sub_category
WHERE parent_slug IN ('product', 'dining-nightlife', 'activities-events')
