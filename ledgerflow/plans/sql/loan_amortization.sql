-- uses: loan_deferral_months repaid_months
SELECT loan_id, month_duration, owner_id, month_last_day, phase,
    round(COLUMNS(['opening', 'interest', 'due', 'repaid', 'closing']), 4) + 0.0
FROM (
    SELECT *, 'deferral' AS phase FROM loan_deferral_months
    UNION ALL
    SELECT loan_id, k, owner_id, last_day(subscription_date + to_months(k - 1)),
        opening, interest, due, repaid, closing, 'repayment'
    FROM repaid_months JOIN loans ON id = loan_id WHERE prepaying = 1)
