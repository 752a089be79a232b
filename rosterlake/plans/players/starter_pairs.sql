-- uses: player_results
WITH started AS (
    SELECT season, league_id, week, roster_id, player_id,
           count(*) OVER (PARTITION BY season, player_id) AS starts
    FROM player_results WHERE is_starter
), seasons AS (
    SELECT season, count(DISTINCT (league_id, week, roster_id)) AS lineups FROM started GROUP BY ALL
), pairs AS (
    SELECT a.season, a.player_id AS player_a, b.player_id AS player_b, count(*) AS together,
           a.starts AS starts_a, b.starts AS starts_b
    FROM started a JOIN started b USING (league_id, week, roster_id)
    WHERE a.player_id < b.player_id
    GROUP BY ALL
)
SELECT pairs.*, together / lineups AS support, together * lineups / (starts_a * starts_b) AS lift
FROM pairs JOIN seasons USING (season)
WHERE together >= 2 AND together * 200 >= lineups
