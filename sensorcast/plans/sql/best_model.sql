SELECT * FROM (SELECT DISTINCT * FROM model_registry) WHERE test_overall_rmse IS NOT NULL
ORDER BY test_overall_rmse, created_at, model_file, model_name LIMIT 1
