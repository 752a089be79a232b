-- uses: transaction_table
SELECT * FROM transaction_table WHERE type = 'trade'
