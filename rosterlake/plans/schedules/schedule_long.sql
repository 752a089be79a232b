WITH weekly AS (
    SELECT league_id, candidate, unnest(rounds) AS games, generate_subscripts(rounds, 1) AS week
    FROM (SELECT DISTINCT * FROM schedule_candidates)
), listed AS (
    SELECT league_id, candidate, week, generate_subscripts(games, 1) - 1 AS slot,
           unnest(games) AS game
    FROM weekly
)
SELECT league_id, candidate, CAST(week AS INTEGER) AS week, CAST(slot AS INTEGER) AS slot,
       names[1] AS team_a, names[2] AS team_b,
       replace('[' || names[1] || ', ' || names[2] || ']', chr(39), '') AS mu
FROM (SELECT *, list_sort(list_filter(game, lambda name: name IS NOT NULL)) AS names FROM listed)
WHERE len(names) IN (1, 2)
