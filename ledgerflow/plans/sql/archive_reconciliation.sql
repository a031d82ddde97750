-- uses: arrived_files arrived_statements arrived_transactions arrived_trades
-- uses: statement_violations export_violations
WITH keys AS (
    SELECT file_id, 'transaction' AS part,
        transaction_id NOT IN (SELECT id FROM bank_transactions) AS missing
    FROM (SELECT DISTINCT file_id, transaction_id FROM arrived_transactions)
    UNION ALL
    SELECT file_id, 'snapshot',
        NOT EXISTS (FROM balances b WHERE b.account_id = s.account_id AND b.date = s.date)
    FROM (SELECT DISTINCT file_id, account_id, date FROM arrived_statements) s
    UNION ALL
    SELECT file_id, 'operation', NOT EXISTS (
        FROM security_operations o WHERE o.account_id = t.account_id AND o.date = t.date
            AND o.isin = t.isin AND o.quantity = t.quantity)
    FROM (SELECT DISTINCT file_id, account_id, date, isin, quantity FROM arrived_trades) t
),
counted AS (
    SELECT file_id,
        CASE WHEN bool_or(missing) THEN 'incomplete' ELSE 'complete' END AS verdict,
        count(*) FILTER (part = 'transaction') AS transactions,
        count(*) FILTER (part = 'snapshot') AS snapshots,
        count(*) FILTER (part = 'operation') AS operations,
        count(*) FILTER (part = 'transaction' AND missing) AS missing_transactions,
        count(*) FILTER (part = 'snapshot' AND missing) AS missing_snapshots,
        count(*) FILTER (part = 'operation' AND missing) AS missing_operations
    FROM arrived_files
    ANTI JOIN statement_violations USING (file_id)
    ANTI JOIN export_violations USING (file_id)
    LEFT JOIN keys USING (file_id)
    GROUP BY file_id
)
SELECT file_id, owner_id, kind, coalesce(verdict, 'invalid') AS status,
    counted.* EXCLUDE (file_id, verdict)
FROM arrived_files LEFT JOIN counted USING (file_id)
WHERE archived
