SELECT * EXCLUDE (response_id, entry_no) FROM split_deals_merchants
