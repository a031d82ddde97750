SELECT owner_id, account_id, date AS snapshot_date, value AS snapshot_value FROM balances
QUALIFY row_number() OVER (PARTITION BY owner_id, account_id ORDER BY date DESC, id DESC) = 1
