-- uses: deferred_months
SELECT loan_id, k // 12 + 1 AS deferral_year, owner_id, month_last_day, balance AS opening,
    accrued AS interest, balance + accrued AS closing
FROM deferred_months WHERE k % 12 = 1
