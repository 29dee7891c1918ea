SELECT DISTINCT suite, random_state, run_at, score, train_score, model, parameters, ntree_limit,
       max_round,
       CASE WHEN isfinite(score) THEN printf('%d-%s-%.5f.model', random_state, model, score) END
           AS model_file
FROM model_runs
