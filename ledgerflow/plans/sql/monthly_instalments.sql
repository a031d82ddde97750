-- uses: loan_amortization
SELECT owner_id, month_last_day, count(*) AS loans, sum(due::DECIMAL(28, 4)) AS due
FROM loan_amortization a WHERE phase = 'repayment' AND a.due IS NOT NULL GROUP BY ALL
