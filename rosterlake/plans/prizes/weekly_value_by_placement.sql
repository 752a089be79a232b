-- uses: weekly_wins_by_league
SELECT placement, tops AS weekly_wins, CAST(10 * tops AS DOUBLE) AS weekly_payout, leagues,
       10 * tops / nullif(leagues, 0) AS avg_final_payout
FROM (SELECT placement, CAST(coalesce(sum(weekly_wins), 0) AS BIGINT) AS tops,
             count(DISTINCT league_id) AS leagues
      FROM (SELECT placement, nullif(nullif(league_id, ''), 'NA') AS league_id,
                   nullif(nullif(user_id, ''), 'NA') AS user_id
            FROM standings WHERE placement IS NOT NULL)
      LEFT JOIN weekly_wins_by_league USING (league_id, user_id)
      GROUP BY placement)
