WITH l AS (SELECT feature_set_name, arg_max(filename, (created_at, filename)) AS filename, max(created_at) AS created_at
           FROM feature_catalog GROUP BY feature_set_name)
SELECT feature_set_name, filename, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, feature_set_name DESC) AS INTEGER) AS age_rank,
       row_number() OVER (ORDER BY created_at DESC, feature_set_name DESC) <= 5 AS keep
FROM l
