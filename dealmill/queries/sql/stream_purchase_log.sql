SELECT full_name, sent_time AS purchase_time, purchased FROM logged_purchases
