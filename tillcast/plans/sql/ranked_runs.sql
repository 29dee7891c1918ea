-- All runs with a private score, best first within their suite.
SELECT suite,
       (row_number() OVER (PARTITION BY suite ORDER BY private_score, random_state))::INT AS place,
       random_state, private_score, score, ntree_limit,
       CASE WHEN score >= 0 AND score < 1 AND ntree_limit > 0 THEN (1 - score) / ntree_limit END
           AS weight
FROM {{score_model_suite}} JOIN (SELECT DISTINCT * FROM model_runs) USING (suite, random_state)
WHERE private_score IS NOT NULL
