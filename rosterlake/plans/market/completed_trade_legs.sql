-- uses: trade_table, loaded_transactions
SELECT * FROM trade_table
WHERE transaction_id IN (SELECT transaction_id FROM loaded_transactions WHERE status = 'complete')
