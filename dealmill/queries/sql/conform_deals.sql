SELECT deals.* EXCLUDE (merchant_postal_code)
               REPLACE (plain.description AS description, plain.fine_print AS fine_print)
FROM fill_deal_defaults AS deals
JOIN (SELECT DISTINCT * FROM strip_html) AS plain ON plain.message_id = deals.message_id
WHERE deals.id IS NOT NULL
