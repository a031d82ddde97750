-- uses: deferred_months loan_prepayments
SELECT loan_id, k AS month_duration, owner_id, month_last_day, balance AS opening,
    accrued / 12 AS interest, (first_value(e) OVER same_year)::DOUBLE AS due,
    (sum(e) OVER same_year - first_value(e) OVER same_year)::DOUBLE AS repaid,
    balance - e::DOUBLE + CASE WHEN k % 12 = 0 AND k < max(k) OVER (PARTITION BY loan_id)
        THEN accrued ELSE 0 END AS closing
FROM (SELECT *, coalesce(prepaid, 0) AS e
      FROM deferred_months LEFT JOIN loan_prepayments USING (loan_id, k))
WINDOW same_year AS (PARTITION BY loan_id, year_start ORDER BY k)
