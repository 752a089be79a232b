-- uses: scenario_comparison
WITH profits AS (
    SELECT 'hist_profit' AS scenario, hist_profit AS profit FROM scenario_comparison
    UNION ALL SELECT 'scenario_1_profit', scenario_1_profit FROM scenario_comparison
    UNION ALL SELECT 'scenario_2_profit', scenario_2_profit FROM scenario_comparison
    UNION ALL SELECT 'scenario_3_profit', scenario_3_profit FROM scenario_comparison
)
SELECT s.scenario, CAST(b.low AS INTEGER) AS bin_start, CAST(b.low + 25 AS INTEGER) AS bin_end,
       (SELECT count(*) FROM profits p
        WHERE p.scenario = s.scenario AND p.profit >= b.low
          AND (p.profit < b.low + 25 OR (b.low = 350 AND p.profit = 375))) AS users
FROM unnest(['hist_profit', 'scenario_1_profit', 'scenario_2_profit', 'scenario_3_profit'])
         s(scenario),
     range(-200, 375, 25) b(low)
