-- uses: usable_podium
SELECT user_id, coalesce(sum(scenario_1), 0) AS scenario_1,
       coalesce(sum(scenario_2), 0) AS scenario_2, coalesce(sum(scenario_3), 0) AS scenario_3
FROM usable_podium finish JOIN payouts prize ON prize.placement = CAST(finish.placement AS VARCHAR)
WHERE finish.payout > 0 AND finish.placement BETWEEN 1 AND 3
GROUP BY user_id
