-- uses: prize_accounts, weekly_wins
SELECT user_id, seasons, CAST(35 * seasons AS DOUBLE) AS total_buy_in,
       CAST(paid AS DOUBLE) AS payout, CAST(won_1 AS DOUBLE) AS scenario_1,
       CAST(won_2 AS DOUBLE) AS scenario_2, CAST(won_3 AS DOUBLE) AS scenario_3,
       consolations AS consolation_wins, CAST(50 * consolations AS DOUBLE) AS refund,
       coalesce(w.weekly_wins, 0) AS weekly_wins
FROM prize_accounts LEFT JOIN weekly_wins w USING (user_id)
