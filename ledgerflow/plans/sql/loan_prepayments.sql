-- Early payments summed per month of their loan's schedule.
SELECT id AS loan_id, (date_diff('month', subscription_date, payment.date) + 1)::INT AS k,
    sum(payment.amount) AS prepaid
FROM (SELECT id, subscription_date, unnest(early_payments) AS payment FROM loans)
WHERE payment.date IS NOT NULL AND payment.amount IS NOT NULL
GROUP BY ALL
