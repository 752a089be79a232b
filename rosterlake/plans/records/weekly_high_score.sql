-- uses: matchup_table
SELECT season, week, count(*) OVER (PARTITION BY season, week) AS teams, points AS highest_score,
       count(*) OVER (PARTITION BY season, week, points) AS holders, league_id, roster_id, user_id
FROM (SELECT DISTINCT season, week, league_id, roster_id_root AS roster_id,
             user_id_root AS user_id, points_root AS points
      FROM matchup_table)
QUALIFY row_number() OVER (PARTITION BY season, week ORDER BY points DESC, league_id, roster_id) = 1
