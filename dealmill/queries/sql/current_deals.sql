SELECT * EXCLUDE (position) FROM deal_versions QUALIFY position = max(position) OVER (PARTITION BY id)
