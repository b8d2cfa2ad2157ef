SELECT name, name_key FROM spelling_keys WHERE delivered
