-- uses: weekly_top_scorers
SELECT user_id, league_id, count(DISTINCT week) AS weekly_wins,
       CAST(sum(count(DISTINCT week)) OVER (PARTITION BY user_id) AS BIGINT) AS career_wins
FROM weekly_top_scorers
GROUP BY user_id, league_id
