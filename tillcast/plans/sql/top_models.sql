SELECT * FROM {{ranked_runs}} WHERE place <= 9
