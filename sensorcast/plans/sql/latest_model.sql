SELECT * FROM model_registry ORDER BY created_at DESC, model_name, model_file, test_overall_rmse NULLS LAST LIMIT 1
