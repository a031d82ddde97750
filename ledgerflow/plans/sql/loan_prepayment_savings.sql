-- uses: repaid_months loan_prepayments
SELECT id AS loan_id, owner_id, last_day(subscription_date + to_months(months - 1)) AS last_month,
    (SELECT coalesce(sum(prepaid), 0) FROM loan_prepayments p
     WHERE p.loan_id = id AND k BETWEEN 1 AND months)::DECIMAL(24, 2) AS prepaid,
    round(paid, 4) AS interest_paid, round(unpaid, 4) AS interest_without,
    round(unpaid - paid, 4) AS interest_saved
FROM loans JOIN (
    SELECT loan_id AS id, max(k) AS months,
        sum(interest ORDER BY k) FILTER (prepaying = 1) AS paid,
        sum(interest ORDER BY k) FILTER (prepaying = 0) AS unpaid
    FROM repaid_months GROUP BY 1) USING (id)
