-- uses: weekly_top_scorers
SELECT season, user_id, count(DISTINCT (league_id, week)) AS weekly_wins,
       CAST(10 * weekly_wins AS DOUBLE) AS prize, max(points) AS best_score
FROM weekly_top_scorers GROUP BY season, user_id
