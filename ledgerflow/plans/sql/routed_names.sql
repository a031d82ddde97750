-- The number of attempts depends on where batches end, and is left out.
-- uses: arrived_files arrived_trades statement_violations export_violations added_securities
WITH broken AS (
    SELECT file_id, min(rule) AS rule
    FROM (FROM statement_violations UNION ALL FROM export_violations) GROUP BY file_id
),
waiting AS (
    SELECT file_id FROM arrived_trades
    ANTI JOIN securities USING (isin)
    ANTI JOIN (FROM added_securities WHERE mode = 'stream') USING (isin)
),
explained AS (
    SELECT *,
        coalesce(rule, CASE WHEN file_id IN (FROM waiting) THEN 'unknown_security' END) AS reason
    FROM arrived_files LEFT JOIN broken USING (file_id) WHERE NOT archived
)
SELECT owner_id, file_name, file_id, kind, digest,
    CASE WHEN reason IS NULL THEN 'archived' ELSE 'failed' END AS status, reason,
    count(*) OVER namesakes AS deliveries,
    reason IS NULL AND count(rule) OVER namesakes > 0 AS corrected
FROM explained
WINDOW namesakes AS (PARTITION BY owner_id, file_name)
QUALIFY latest
