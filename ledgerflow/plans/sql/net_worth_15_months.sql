-- uses: monthly_gross_assets loan_amortization savings_rate
SELECT owner_id, month_last_day, date_trunc('month', month_last_day)::DATE AS month_first_day,
    gross_asset_value, coalesce(debt, 0)::DOUBLE AS loaned_amount,
    round(gross_asset_value - coalesce(debt, 0), 2)::DOUBLE AS net_asset_value,
    credit_value, expense_value, saving_value, saving_rate
FROM monthly_gross_assets
LEFT JOIN (SELECT owner_id, month_last_day, sum(closing::DECIMAL(28, 4)) AS debt
           FROM loan_amortization GROUP BY ALL) USING (owner_id, month_last_day)
LEFT JOIN savings_rate USING (owner_id, month_last_day)
WHERE month_last_day > DATE '2024-03-31'
