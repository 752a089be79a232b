-- uses: prize_accounts, weekly_wins
SELECT user_id, seasons, CAST(50 * seasons AS DOUBLE) AS spend, CAST(won_2 AS DOUBLE) AS winnings,
       tops AS weekly_wins, CAST(10 * tops AS DOUBLE) AS weekly_profit,
       CAST(won_2 + 10 * tops - 50 * seasons AS DOUBLE) AS profit
FROM (SELECT a.*, coalesce(w.weekly_wins, 0) AS tops
      FROM prize_accounts a LEFT JOIN weekly_wins w USING (user_id))
