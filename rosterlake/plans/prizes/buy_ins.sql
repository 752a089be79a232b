-- uses: prize_accounts
SELECT user_id, seasons, CAST(35 * seasons AS DOUBLE) AS total_buy_in FROM prize_accounts
