-- uses: weekly_wins_by_league
SELECT league_id, user_id, placement, count(*) AS listed, coalesce(weekly_wins, 0) AS weekly_wins
FROM (SELECT placement, nullif(nullif(league_id, ''), 'NA') AS league_id,
             nullif(nullif(user_id, ''), 'NA') AS user_id
      FROM standings WHERE placement IS NOT NULL)
LEFT JOIN weekly_wins_by_league USING (league_id, user_id)
GROUP BY ALL
