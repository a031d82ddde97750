WITH payees AS (
    SELECT owner_id, is_expense, clean_payee, list_sort(list(DISTINCT date)) AS days,
        list_sort(list(amount))[(count(*) + 1) // 2] AS typical_amount
    FROM bank_transactions WHERE NOT user_ignore_transaction AND clean_payee IS NOT NULL
    GROUP BY ALL
),
spaced AS (
    SELECT *, list_transform(range(1, len(days)), lambda i: days[i + 1] - days[i]) AS gaps
    FROM payees
)
SELECT owner_id, is_expense, clean_payee,
    CASE WHEN len(gaps) >= 5
            AND len(list_filter(gaps, lambda gap: gap BETWEEN 25 AND 35)) >= 0.7 * len(gaps)
            THEN 'monthly'
        WHEN len(gaps) >= 2
            AND len(list_filter(gaps, lambda gap: gap BETWEEN 350 AND 380)) >= 0.7 * len(gaps)
            THEN 'yearly' END AS frequency,
    days[1] AS first_date, days[-1] AS last_date, typical_amount,
    EXISTS (FROM planned_transactions p WHERE p.owner_id = s.owner_id
        AND p.is_expense = s.is_expense
        AND lower(strip_accents(p.payee)) = lower(strip_accents(clean_payee))) AS planned
FROM spaced s WHERE frequency IS NOT NULL
