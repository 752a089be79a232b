-- uses: league_settings
SELECT l.league_id, l.season,
       CAST(unnest(range(1, CASE WHEN l.season < now.season THEN l.playoff_week_start
                                 ELSE now.week END)) AS INTEGER) AS week
FROM league_settings l,
     (SELECT TRY_CAST(season AS INTEGER) AS season, week FROM season_state
      WHERE regexp_full_match(season, '[0-9]{4}') ORDER BY 1 DESC LIMIT 1) now
WHERE l.season IS NOT NULL
