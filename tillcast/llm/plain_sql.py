"""Brute-force DuckDB reference implementations of selected queries.

They share no code with the operators and are used to validate them on data that fits one machine.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n - 2)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, reached FROM reach JOIN links ON one = doc_id WHERE reached < other
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, least(len(words), 13) AS size, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER w AS onward
    FROM words
    WINDOW w AS (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
), passages AS (
    SELECT DISTINCT item_id, size, onward AS passage
    FROM stretches
    WHERE item_id IS NOT NULL AND len(onward) = size
), hits AS (
    SELECT s.doc_id, p.item_id, unnest(range(s.place, s.place + p.size)) AS place
    FROM stretches s JOIN passages p ON s.word = p.passage[1] AND s.onward[1:p.size] = p.passage
    WHERE s.doc_id IS NOT NULL AND p.size < 13
    UNION ALL
    SELECT s.doc_id, p.item_id, unnest(range(s.place, s.place + p.size))
    FROM stretches s JOIN passages p ON s.onward = p.passage
    WHERE s.doc_id IS NOT NULL
), sizes AS (
    SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(units[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                     ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
