-- uses: team_scores, schedule_long
WITH named AS (
    SELECT league_id, week, username, max(points) AS points FROM team_scores GROUP BY ALL
), sides AS (
    SELECT league_id, candidate, week, team_a AS team, team_b AS rival FROM schedule_long
    UNION SELECT league_id, candidate, week, team_b, team_a FROM schedule_long
), replayed AS (
    SELECT s.league_id, s.candidate, s.team, count(*) FILTER (own.points > other.points) AS wins
    FROM sides s
    JOIN named own ON own.league_id = s.league_id AND own.week = s.week AND own.username = s.team
    JOIN named other
      ON other.league_id = s.league_id AND other.week = s.week AND other.username = s.rival
    WHERE s.team <> s.rival
    GROUP BY ALL
)
SELECT league_id, team, count(*) AS candidates, min(wins) AS min_wins, max(wins) AS max_wins,
       CAST(sum(wins) AS DOUBLE) / count(*) AS mean_wins
FROM replayed
GROUP BY ALL
