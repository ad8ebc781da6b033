SELECT id, name, address, postal_code, country, phone_number FROM merchants_by_id
