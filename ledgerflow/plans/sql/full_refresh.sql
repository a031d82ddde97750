-- uses: added_lookups added_accounts added_balances ofx_statement_ingest load_securities
-- uses: broker_export_ingest update_security_info quote_normalize
WITH spans AS (
    SELECT isin, min(date) FILTER (operation_type = 'purchase') AS first_day,
        CASE WHEN sum(quantity) FILTER (operation_type = 'purchase')
                = coalesce(sum(quantity) FILTER (operation_type = 'sale'), 0)
            THEN max(date) FILTER (operation_type = 'sale') ELSE DATE '2025-06-20' END AS last_day
    FROM (FROM security_operations UNION ALL BY NAME FROM broker_export_ingest)
    GROUP BY isin
),
added_prices AS (
    SELECT isin, date
    FROM spans s JOIN securities USING (isin) JOIN quote_normalize b USING (ticker)
    WHERE lower(strip_accents(ticker)) <> 'undefined' AND date BETWEEN first_day AND last_day
        AND NOT EXISTS (FROM security_prices p WHERE p.isin = s.isin AND p.date >= b.date)
),
counts (table_name, rows_before, rows_added, rows_changed) AS (VALUES
    ('lookups', (SELECT count(*) FROM lookups), (SELECT count(*) FROM added_lookups), 0),
    ('accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM added_accounts), 0),
    ('balances', (SELECT count(*) FROM balances), (SELECT count(*) FROM added_balances), 0),
    ('bank_transactions', (SELECT count(*) FROM bank_transactions),
        (SELECT count(*) FROM ofx_statement_ingest), 0),
    ('securities', (SELECT count(*) FROM securities), (SELECT count(*) FROM load_securities),
        (SELECT count(*) FROM update_security_info WHERE changed)),
    ('security_operations', (SELECT count(*) FROM security_operations),
        (SELECT count(*) FROM broker_export_ingest), 0),
    ('security_prices', (SELECT count(*) FROM security_prices),
        (SELECT count(*) FROM added_prices), 0)
)
SELECT *, rows_before + rows_added AS rows_after FROM counts
