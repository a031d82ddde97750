-- uses: savings_rate monthly_instalments
SELECT *, CASE WHEN ratio IS NOT NULL THEN cume_dist() OVER (
    PARTITION BY month_last_day, ratio IS NULL ORDER BY ratio) END AS percentile
FROM (
    SELECT owner_id, month_last_day, loans, due::DOUBLE AS instalments, credit_value,
        CASE WHEN credit_value > 0
            THEN round(due * 10000000000 / (credit_value * 100)) / 1e8 END AS ratio
    FROM savings_rate JOIN monthly_instalments USING (owner_id, month_last_day))
