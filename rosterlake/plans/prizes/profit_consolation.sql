-- uses: prize_accounts
SELECT user_id, seasons, CAST(50 * seasons AS DOUBLE) AS spend, CAST(won_3 AS DOUBLE) AS winnings,
       consolations AS consolation_wins, CAST(50 * consolations AS DOUBLE) AS refund,
       CAST(won_3 + 50 * consolations - 50 * seasons AS DOUBLE) AS profit
FROM prize_accounts
