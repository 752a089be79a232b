-- uses: users_table, usable_podium, repriced_prizes
SELECT user_id, seasons, coalesce(paid, 0) AS paid, coalesce(consolations, 0) AS consolations,
       coalesce(scenario_1, 0) AS won_1, coalesce(scenario_2, 0) AS won_2,
       coalesce(scenario_3, 0) AS won_3
FROM (SELECT user_id, count(DISTINCT league_id) AS seasons FROM users_table GROUP BY user_id)
LEFT JOIN (SELECT user_id, sum(payout) FILTER (payout > 0) AS paid,
                  count(*) FILTER (placement = 4) AS consolations
           FROM usable_podium GROUP BY user_id) USING (user_id)
LEFT JOIN repriced_prizes USING (user_id)
