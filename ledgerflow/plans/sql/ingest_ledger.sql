-- uses: statement_file_scan validate_ofx_files validate_broker_files price_trades load_securities
WITH broken AS (
    SELECT file_id, min(rule) AS rule
    FROM (FROM validate_ofx_files UNION ALL FROM validate_broker_files) GROUP BY file_id
),
explained AS (
    SELECT *, coalesce(rule, CASE WHEN file_id IN (
        SELECT file_id FROM price_trades
        ANTI JOIN securities USING (isin) ANTI JOIN load_securities USING (isin))
        THEN 'unknown_security' END) AS reason
    FROM statement_file_scan LEFT JOIN broken USING (file_id)
)
SELECT file_id, owner_id, file_name, kind, digest,
    CASE WHEN reason IS NULL THEN 'archived' ELSE 'failed' END AS status, reason,
    CASE WHEN retried THEN 2 ELSE 1 END AS attempt
FROM explained
