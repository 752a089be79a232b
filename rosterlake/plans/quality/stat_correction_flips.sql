-- uses: first_results, game_sides
WITH first_scores AS (
    SELECT league_id, week, roster_id, matchup_id, coalesce(sum(points), 0) AS points
    FROM first_results WHERE is_starter AND username IS NOT NULL GROUP BY ALL
), margins AS (
    SELECT g.league_id, g.week, g.roster_id_root, g.roster_id_challenger,
           CAST(a.points - b.points AS DOUBLE) AS old_margin,
           CAST(g.points_root - g.points_challenger AS DOUBLE) AS new_margin
    FROM first_scores a
    JOIN first_scores b
      ON b.league_id = a.league_id AND b.week = a.week AND b.matchup_id = a.matchup_id
    JOIN game_sides g
      ON g.league_id = a.league_id AND g.week = a.week
     AND g.roster_id_root = a.roster_id AND g.roster_id_challenger = b.roster_id
    WHERE a.roster_id < b.roster_id
)
SELECT league_id, week, roster_id_root, roster_id_challenger,
       ['challenger', 'tie', 'root'][sign(old_margin) + 2] AS old_outcome,
       ['challenger', 'tie', 'root'][sign(new_margin) + 2] AS new_outcome,
       old_margin, new_margin
FROM margins
WHERE sign(old_margin) <> sign(new_margin)
