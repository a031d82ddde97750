-- uses: export_cells
SELECT l.file_id, l.line, l.owner_id,
    try_cast(regexp_extract(a.text, '[0-9]{11}') AS BIGINT) AS account_id,
    l.cells[list_position(h.cells, 'Date')] AS date_text,
    l.cells[list_position(h.cells, 'Opération')] AS label,
    l.cells[list_position(h.cells, 'Valeur')] AS name,
    l.cells[list_position(h.cells, 'ISIN')] AS isin,
    l.cells[list_position(h.cells, 'Quantité')] AS quantity_text,
    l.cells[list_position(h.cells, 'Montant Net')] AS net_text,
    l.cells[list_position(h.cells, 'Frais')] AS fees_text
FROM export_cells l
JOIN export_cells a ON a.file_id = l.file_id AND a.line = 3
JOIN export_cells h ON h.file_id = l.file_id AND h.line = 5
WHERE l.line > 5 AND l.text <> ''
