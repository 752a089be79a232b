SELECT * FROM league_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC) = 1
