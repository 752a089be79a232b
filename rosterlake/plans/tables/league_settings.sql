SELECT league_id,
       CASE WHEN regexp_full_match(season, '[0-9]{4}')
            THEN TRY_CAST(season AS INTEGER) END AS season,
       status AS league_status,
       settings.playoff_week_start AS playoff_week_start,
       coalesce(settings.waiver_type > 0, false) AS bids_count
FROM leagues
