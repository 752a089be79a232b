-- uses: player_results
WITH owned AS (
    SELECT season, week, player_id, count(DISTINCT league_id) AS rostered_in,
           count(DISTINCT league_id) FILTER (is_starter) AS started_in
    FROM player_results GROUP BY ALL
), active AS (
    SELECT season, week, count(DISTINCT league_id) AS leagues FROM player_results GROUP BY ALL
)
SELECT o.season, o.week, o.player_id, a.leagues, o.rostered_in, o.started_in,
       o.rostered_in / a.leagues AS rostered_share, o.started_in / a.leagues AS started_share,
       CASE WHEN o.week > 1 THEN o.rostered_in - coalesce(earlier.rostered_in, 0) END
           AS rostered_change
FROM owned o
JOIN active a ON a.season = o.season AND a.week = o.week
LEFT JOIN owned earlier
  ON earlier.season = o.season AND earlier.week = o.week - 1 AND earlier.player_id = o.player_id
