-- Walks through the candidate lines one at a time, carrying the ISINs and names taken so far.
-- uses: arrived_trades loaded_files
WITH RECURSIVE candidates AS (
    SELECT mode, isin, name, lower(strip_accents(name)) AS folded, file_id,
        row_number() OVER (PARTITION BY mode ORDER BY file_id, line) AS turn
    FROM arrived_trades JOIN loaded_files USING (file_id)
    WHERE isin NOT IN (SELECT isin FROM securities)
        AND lower(strip_accents(name)) NOT IN (SELECT lower(strip_accents(name)) FROM securities)
),
walk AS (
    SELECT mode, turn, true AS added, [isin] AS isins, [folded] AS names
    FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.mode, c.turn,
        NOT list_contains(isins, isin) AND NOT list_contains(names, folded) AS is_free,
        CASE WHEN is_free THEN list_append(isins, isin) ELSE isins END,
        CASE WHEN is_free THEN list_append(names, folded) ELSE names END
    FROM walk w JOIN candidates c ON c.mode = w.mode AND c.turn = w.turn + 1
)
SELECT mode, isin, name, file_id FROM candidates JOIN walk USING (mode, turn) WHERE added
