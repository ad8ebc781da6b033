SELECT hit_id, index_name, message FROM index_hits
