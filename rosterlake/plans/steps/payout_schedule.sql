SELECT TRY_CAST(placement AS INTEGER) AS placement,
       CAST(coalesce(sum(scenario_1), 0) AS DOUBLE) AS scenario_1,
       CAST(coalesce(sum(scenario_2), 0) AS DOUBLE) AS scenario_2,
       CAST(coalesce(sum(scenario_3), 0) AS DOUBLE) AS scenario_3
FROM payouts
WHERE placement IN ('1', '2', '3')
GROUP BY 1
