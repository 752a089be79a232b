-- uses: matchup_table
SELECT season, count(*) AS game_rows, max(points_root) AS best_score
FROM matchup_table WHERE season >= 2019 GROUP BY season
