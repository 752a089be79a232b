-- uses: scenario_comparison
SELECT scenario, count(*) AS managers, count(*) FILTER (profit > 0) AS in_profit,
       count(*) FILTER (profit > recorded) AS better_off,
       count(*) FILTER (profit < recorded) AS worse_off,
       CAST(sum(CAST(profit AS DECIMAL(18, 2))) AS DOUBLE) / count(*) AS mean_profit,
       min(profit) AS worst_profit, max(profit) AS best_profit
FROM (SELECT *, hist_profit AS recorded FROM scenario_comparison)
UNPIVOT (profit FOR scenario
         IN (hist_profit, scenario_1_profit, scenario_2_profit, scenario_3_profit))
GROUP BY scenario
