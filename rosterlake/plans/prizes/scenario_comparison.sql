-- uses: historical_profit, profit_podium, profit_weekly_bonus, profit_consolation
SELECT user_id, recorded.profit AS hist_profit, one.profit AS scenario_1_profit,
       two.profit AS scenario_2_profit, three.profit AS scenario_3_profit
FROM historical_profit recorded
JOIN profit_podium one USING (user_id)
JOIN profit_weekly_bonus two USING (user_id)
JOIN profit_consolation three USING (user_id)
