-- uses: costed_positions
SELECT owner_id, account_id, isin, date AS valid_from,
    least(DATE '2025-06-20',
        lead(date) OVER holding - (lead(total_quantity) OVER holding <> 0)::INT) AS valid_to,
    total_quantity, spent, bought
FROM costed_positions
WINDOW holding AS (PARTITION BY owner_id, account_id, isin ORDER BY date)
QUALIFY total_quantity > 0 AND date <= DATE '2025-06-20'
