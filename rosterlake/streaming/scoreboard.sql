-- uses: lineup_totals
SELECT league_id, week, matchup_id, count(*) AS teams,
       CAST(max(score) AS DOUBLE) AS high_score, CAST(min(score) AS DOUBLE) AS low_score,
       CASE WHEN count(*) FILTER (leads) = 1 THEN max(roster_id) FILTER (leads) END AS leader,
       make_timestamp(epoch_us(max(fetched_at))) AS updated_at
FROM (SELECT *, coalesce(points, 0) AS score,
             score = max(score) OVER (PARTITION BY league_id, week, matchup_id) AS leads
      FROM lineup_totals WHERE matchup_id IS NOT NULL)
GROUP BY league_id, week, matchup_id
