-- uses: prize_accounts
SELECT user_id, seasons, CAST(35 * seasons AS DOUBLE) AS total_buy_in,
       CAST(paid AS DOUBLE) AS payout, CAST(paid - 35 * seasons AS DOUBLE) AS profit,
       rank() OVER (ORDER BY paid - 35 * seasons) AS profit_rank
FROM prize_accounts
