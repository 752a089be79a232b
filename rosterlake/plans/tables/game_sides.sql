-- uses: team_scores
SELECT league_id, a.season, week, matchup_id,
       a.roster_id AS roster_id_root, a.user_id AS user_id_root,
       a.username AS username_root, a.points AS points_root,
       b.roster_id AS roster_id_challenger, b.user_id AS user_id_challenger,
       b.username AS username_challenger, b.points AS points_challenger
FROM team_scores a JOIN team_scores b USING (league_id, week, matchup_id)
WHERE a.roster_id <> b.roster_id
