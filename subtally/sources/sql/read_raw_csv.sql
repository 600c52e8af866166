SELECT * EXCLUDE (line_id, exported_on) FROM exported_customers
