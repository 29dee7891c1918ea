SELECT file_name, count(outcome) AS n_lines,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
       count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
       count(*) FILTER (outcome = 'good') AS n_good,
       n_bad_shape + n_bad_date + n_bad_number = 0 AS passed
FROM (SELECT DISTINCT file_name FROM csv_lines WHERE regexp_matches(file_name, '^(train|test)_'))
LEFT JOIN {{panel_lines}} USING (file_name)
GROUP BY file_name
