-- uses: loaded_transactions
SELECT league_id, season, type, week, transaction_id, status,
       CASE WHEN bids_count THEN settings.waiver_bid END AS bid,
       roster_ids[1] AS roster_id,
       map_keys(adds)[1] AS player_add,
       map_keys(drops)[1] AS player_drop,
       map_values(metadata)[1] AS notes
FROM loaded_transactions
WHERE type IN ('waiver', 'free_agent')
