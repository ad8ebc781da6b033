SELECT category, count(*) AS deals, avg(price) AS mean_price, avg(discount_percentage) AS mean_discount,
       var_samp(price) AS price_variance, var_samp(discount_percentage) AS discount_variance,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT discount_percentage) > 1
            THEN corr(price, discount_percentage) END AS correlation
FROM current_deals WHERE price > 0
GROUP BY category
