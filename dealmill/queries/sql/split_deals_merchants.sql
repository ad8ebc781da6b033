SELECT response_id, entry_no, id, parent_slug AS category, sub_category, title, description,
       fine_print, number_sold, url, price, discount_percentage, provider_name, online,
       expires_at, created_at, updated_at, merchant_id
FROM flatten_deals JOIN categories ON slug = sub_category
WHERE parent_slug IN ('product', 'dining-nightlife', 'activities-events')
