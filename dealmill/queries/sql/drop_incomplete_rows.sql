SELECT * FROM narrow_deals
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(discount_percentage)
