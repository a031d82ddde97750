-- uses: costed_intervals
SELECT * EXCLUDE (spent, bought), spent / bought / 10000 AS unit_cost_price FROM costed_intervals
