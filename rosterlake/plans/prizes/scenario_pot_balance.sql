-- uses: weekly_wins_by_league
WITH finished AS (
    SELECT league_id, count(DISTINCT placement) AS teams, bool_or(playoff = 0) AS has_consolation,
           list(DISTINCT CAST(placement AS VARCHAR)) FILTER (placement BETWEEN 1 AND 3) AS paid
    FROM standings WHERE league_id IS NOT NULL AND placement IS NOT NULL GROUP BY league_id
), priced AS (
    SELECT league_id, scenario, teams,
           (SELECT coalesce(sum([scenario_1, scenario_2, scenario_3][s.scenario]), 0)
            FROM payouts WHERE list_contains(f.paid, placement)) AS owed,
           CASE WHEN scenario = 2
                THEN (SELECT 10 * coalesce(sum(weekly_wins), 0) FROM weekly_wins_by_league w
                      WHERE w.league_id = f.league_id)
                WHEN scenario = 3 AND has_consolation THEN 50
                ELSE 0 END AS extra
    FROM finished f, unnest([1, 2, 3]) s(scenario)
)
SELECT league_id, scenario, teams, CAST(50 * teams AS DOUBLE) AS pot,
       CAST(owed AS DOUBLE) AS prizes, CAST(extra AS DOUBLE) AS bonus,
       CAST(50 * teams - owed - CAST(extra AS BIGINT) AS DOUBLE) AS surplus
FROM priced
