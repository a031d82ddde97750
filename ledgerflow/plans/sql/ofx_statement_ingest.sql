-- uses: added_transactions
SELECT * EXCLUDE (mode) FROM added_transactions WHERE mode = 'batch'
