-- The lines in delivered(file_name, line_no, line_text, mark), each with a map from header names
-- to its values. The map is null if the line or its header has a bad shape.
WITH texts AS (
    SELECT *, nullif(regexp_replace(line_text, '\r\z', ''), '') AS body,
           '("(?:[^"]|"")*"|[^"' || mark || ']*)' || mark AS cell
    FROM delivered
), lines AS (
    SELECT *, CASE WHEN regexp_full_match(body || mark, '(?:' || cell || ')+') THEN [
        CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(body || mark, cell, 1)
    ] END AS cells
    FROM texts
)
SELECT line.file_name, line.body IS NULL AS skipped,
       CASE WHEN len(line.cells) = len(head.cells) THEN map_from_entries([
           {'k': heading, 'v': nullif(line.cells[list_position(head.cells, heading)], '')}
           FOR heading IN list_distinct(head.cells)
       ]) END AS field
FROM lines AS line
LEFT JOIN lines AS head ON head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no <> 1
