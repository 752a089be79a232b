-- uses: player_results, loaded_transactions
WITH stints AS (
    SELECT league_id, roster_id, player_id, min(week) AS first_week, max(week) AS last_week,
           count(*) FILTER (is_starter) AS starts,
           CAST(coalesce(sum(points) FILTER (is_starter), 0) AS DOUBLE) AS starter_points
    FROM (SELECT *, week - row_number() OVER (PARTITION BY league_id, roster_id, player_id
                                              ORDER BY week) AS stint
          FROM player_results)
    GROUP BY league_id, roster_id, player_id, stint
), arrivals AS (
    SELECT league_id, week AS first_week, type, created, transaction_id,
           unnest(map_keys(adds)) AS player_id, unnest(map_values(adds)) AS roster_id
    FROM loaded_transactions WHERE status = 'complete'
)
SELECT stints.*, type AS arrived_by
FROM stints LEFT JOIN arrivals USING (league_id, roster_id, player_id, first_week)
QUALIFY row_number() OVER (PARTITION BY league_id, roster_id, player_id, first_week
                           ORDER BY created DESC, transaction_id DESC) = 1
