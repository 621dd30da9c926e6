SELECT model_name, model_file, created_at, coalesce(test_overall_rmse, test_rmse) AS rmse,
       coalesce(test_overall_r2, test_r2) AS r2,
       CAST(row_number() OVER (ORDER BY coalesce(test_overall_rmse, test_rmse) NULLS LAST, created_at, model_file, model_name,
                                      coalesce(test_overall_r2, test_r2) NULLS LAST) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM model_registry)
