-- uses: balance_history
SELECT owner_id, month_last_day, sum(value)::DECIMAL(28, 4) AS gross_asset_value
FROM balance_history GROUP BY ALL
