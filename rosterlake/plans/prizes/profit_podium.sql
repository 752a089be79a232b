-- uses: prize_accounts
SELECT user_id, seasons, CAST(50 * seasons AS DOUBLE) AS spend, CAST(won_1 AS DOUBLE) AS winnings,
       CAST(won_1 - 50 * seasons AS DOUBLE) AS profit
FROM prize_accounts
