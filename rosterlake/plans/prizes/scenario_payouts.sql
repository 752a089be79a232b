-- uses: repriced_prizes
SELECT user_id, CAST(scenario_1 AS DOUBLE) AS scenario_1, CAST(scenario_2 AS DOUBLE) AS scenario_2,
       CAST(scenario_3 AS DOUBLE) AS scenario_3
FROM repriced_prizes
