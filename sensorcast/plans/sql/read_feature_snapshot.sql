SELECT * FROM feature_catalog ORDER BY created_at DESC, filename DESC, feature_set_name DESC LIMIT 1
