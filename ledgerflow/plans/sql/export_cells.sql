-- Every line of every arrived broker export, with its unquoted cells.
-- uses: arrived_files
SELECT file_id, owner_id, line, text, list_transform(
    regexp_extract_all(';' || text, ';("(?:[^"]|"")*"?[^;]*|[^;]*)', 1),
    lambda cell: nullif(CASE WHEN cell LIKE '"%'
        THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
        ELSE cell END, '')) AS cells
FROM (
    SELECT file_id, owner_id, unnest(lines) AS text, generate_subscripts(lines, 1)::INT AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines
          FROM arrived_files WHERE kind = 'csv'))
