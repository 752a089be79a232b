-- uses: team_names, schedule_long
WITH all_drafts AS (
    SELECT DISTINCT league_id, candidate FROM schedule_candidates
), due AS (
    SELECT league_id, candidate, team, unnest(range(1, 15)) AS week, true AS is_due
    FROM all_drafts JOIN team_names USING (league_id)
), seen AS (
    SELECT league_id, candidate, team, week, count(*) AS times
    FROM (SELECT *, unnest([team_a, team_b]) AS team FROM schedule_long)
    WHERE team IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT league_id, candidate, count(DISTINCT team) FILTER (is_due) AS teams,
           count(*) FILTER (is_due AND times IS NULL) AS missing,
           count(*) FILTER (is_due AND times > 1) AS doubled,
           CAST(coalesce(sum(times) FILTER (is_due IS NULL), 0) AS BIGINT) AS strays
    FROM all_drafts
    LEFT JOIN (SELECT * FROM due FULL JOIN seen USING (league_id, candidate, team, week))
        USING (league_id, candidate)
    GROUP BY league_id, candidate
)
SELECT *, teams > 0 AND missing = 0 AND doubled = 0 AND strays = 0 AS sound FROM counted
