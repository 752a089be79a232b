-- uses: player_results, loaded_transactions
WITH filled AS (
    SELECT DISTINCT league_id, roster_id, week FROM player_results
), judged AS (
    FROM filled INTERSECT SELECT league_id, roster_id, week + 1 FROM filled
), log AS (
    SELECT league_id, week, unnest(map_entries(adds)) AS entry, 1 AS change
    FROM loaded_transactions WHERE status = 'complete'
    UNION ALL
    SELECT league_id, week, unnest(map_entries(drops)), -1
    FROM loaded_transactions WHERE status = 'complete'
), signs AS (
    SELECT league_id, roster_id, week, player_id, 1 AS seen, 0 AS noted FROM player_results
    UNION ALL SELECT league_id, roster_id, week + 1, player_id, -1, 0 FROM player_results
    UNION ALL SELECT league_id, entry.value, week, entry.key, 0, change FROM log
)
SELECT league_id, roster_id, week, player_id,
       CAST(sum(seen) AS INTEGER) AS observed, CAST(sum(noted) AS BIGINT) AS logged
FROM signs JOIN judged USING (league_id, roster_id, week)
GROUP BY league_id, roster_id, week, player_id
HAVING sum(seen) <> sum(noted)
