SELECT model_file, created_at, strftime(created_at, '%Y%m%d_%H%M') AS version,
       array_to_string(feature_columns, ',') AS feature_list, num_features = len(feature_columns) AS count_ok
FROM (SELECT DISTINCT * FROM model_registry)
