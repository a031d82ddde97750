-- uses: monthly_spending_report
WITH RECURSIVE categories AS (FROM lookups WHERE kind = 'category'),
reach (category_id, credited) AS (
    SELECT id, id FROM categories
    UNION
    SELECT category_id, parent.id
    FROM reach JOIN categories child ON child.id = credited
    JOIN categories parent ON parent.id = child.parent_id
),
depths AS (SELECT category_id AS credited, (count(*) - 1)::INT AS depth FROM reach GROUP BY 1)
SELECT owner_id, year(month_last_day)::INT AS year, is_expense, credited AS category_id, depth,
    coalesce(sum(amount) FILTER (r.category_id = credited), 0)::DECIMAL(24, 2) AS own_amount,
    sum(amount)::DECIMAL(24, 2) AS total_amount
FROM monthly_spending_report r JOIN reach USING (category_id) JOIN depths USING (credited)
GROUP BY ALL
