SELECT model_name, model_file, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, model_file DESC, model_name DESC) AS INTEGER) AS age_rank,
       row_number() OVER (ORDER BY created_at DESC, model_file DESC, model_name DESC) <= 3 AS keep
FROM (SELECT DISTINCT * FROM model_registry)
