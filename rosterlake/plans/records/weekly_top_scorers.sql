-- uses: matchup_table
SELECT *, count(*) OVER (PARTITION BY league_id, week) AS leaders
FROM (SELECT DISTINCT league_id, season, week, roster_id_root AS roster_id,
             user_id_root AS user_id, username_root AS username, points_root AS points
      FROM matchup_table
      QUALIFY points_root = max(points_root) OVER (PARTITION BY league_id, week))
