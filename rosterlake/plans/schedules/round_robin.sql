-- uses: team_names
WITH seated AS (
    SELECT league_id, list(team ORDER BY team) AS names, count(*) + count(*) % 2 AS n
    FROM team_names GROUP BY league_id HAVING count(*) >= 2
), paired AS (
    SELECT league_id, r, j, names[1 + (j + r * (n // 2)) % (n - 1)] AS one,
           names[CASE WHEN j = 0 THEN n ELSE 1 + (n - 1 - j + r * (n // 2)) % (n - 1) END] AS other
    FROM (SELECT *, unnest(range(n // 2)) AS j
          FROM (SELECT *, unnest(range(least(n - 1, 14))) AS r FROM seated))
)
SELECT league_id, CAST(r + 1 AS INTEGER) AS week, CAST(j AS INTEGER) AS slot,
       least(one, other) AS team_a,
       CASE WHEN other IS NOT NULL THEN greatest(one, other) END AS team_b
FROM paired
