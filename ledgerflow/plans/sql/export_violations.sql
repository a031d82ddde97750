-- uses: arrived_files export_cells arrived_trades
WITH unreadable AS (
    SELECT file_id, 'unreadable' AS rule, owner_id FROM arrived_files
    WHERE kind = 'csv' AND file_id NOT IN (
        SELECT file_id FROM export_cells WHERE line = 5 AND list_has_all(
            cells, ['Date', 'Opération', 'Valeur', 'ISIN', 'Quantité', 'Montant Net', 'Frais']))
),
broken AS (
    SELECT file_id, 'no_account' AS rule, owner_id FROM export_cells
    WHERE line = 3 AND NOT regexp_matches(text, '[0-9]{11}')
    UNION ALL SELECT file_id, 'bad_date', owner_id FROM arrived_trades WHERE date IS NULL
    UNION ALL SELECT file_id, 'bad_label', owner_id FROM arrived_trades WHERE operation_type IS NULL
    UNION ALL SELECT file_id, 'bad_quantity', owner_id FROM arrived_trades
    WHERE coalesce(quantity, 0) = 0
    UNION ALL SELECT file_id, 'bad_amount', owner_id FROM arrived_trades
    WHERE net_amount IS NULL OR fees IS NULL OR gross_amount IS NULL
    UNION ALL SELECT file_id, 'bad_security', owner_id FROM arrived_trades
    WHERE length(isin) > 12 OR name IS NULL OR length(name) > 128
)
SELECT *, count(*) AS violations
FROM (FROM unreadable UNION ALL FROM broken ANTI JOIN unreadable USING (file_id))
GROUP BY ALL
