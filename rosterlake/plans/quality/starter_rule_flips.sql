-- uses: current_lineups, player_results, game_sides
WITH loose_scores AS (
    SELECT league_id, week, roster_id, coalesce(sum(points), 0) AS points
    FROM player_results JOIN current_lineups USING (league_id, week, roster_id)
    WHERE contains(array_to_string(starters, chr(10)), player_id) GROUP BY ALL
), margins AS (
    SELECT g.league_id, g.week, g.roster_id_root, g.roster_id_challenger,
           CAST(a.points - b.points AS DOUBLE) AS old_margin,
           CAST(g.points_root - g.points_challenger AS DOUBLE) AS new_margin
    FROM game_sides g
    JOIN loose_scores a
      ON a.league_id = g.league_id AND a.week = g.week AND a.roster_id = g.roster_id_root
    JOIN loose_scores b
      ON b.league_id = g.league_id AND b.week = g.week AND b.roster_id = g.roster_id_challenger
    WHERE g.roster_id_root < g.roster_id_challenger
)
SELECT league_id, week, roster_id_root, roster_id_challenger,
       ['challenger', 'tie', 'root'][sign(old_margin) + 2] AS old_outcome,
       ['challenger', 'tie', 'root'][sign(new_margin) + 2] AS new_outcome,
       old_margin, new_margin
FROM margins
WHERE sign(old_margin) <> sign(new_margin)
