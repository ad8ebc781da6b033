SELECT provider_name,
       coalesce((SELECT parent_slug FROM categories WHERE slug = category), category) AS parent,
       count(*) AS deals, sum(number_sold)::BIGINT AS total_sold, min(price) AS lowest_price
FROM current_deals
WHERE discount_percentage >= 0.5 AND provider_name IS NOT NULL
GROUP BY 1, 2
