-- uses: current_transactions, league_settings
SELECT * FROM (
    SELECT transaction_id, t.league_id, week, unnest([
        CASE WHEN l.league_id IS NULL THEN 'unknown_league' END,
        CASE WHEN type NOT IN ('trade', 'waiver', 'free_agent') THEN 'other_type' END,
        CASE WHEN coalesce(list_count(roster_ids), 0) = 0 THEN 'no_roster' END,
        CASE WHEN type IN ('waiver', 'free_agent')
              AND (cardinality(adds) > 1 OR cardinality(drops) > 1) THEN 'extra_players' END,
        CASE WHEN type = 'waiver' AND l.bids_count AND t.settings.waiver_bid IS NULL
             THEN 'missing_bid' END,
        CASE WHEN type = 'trade' AND NOT list_has_all(coalesce(map_keys(drops), []), map_keys(adds))
             THEN 'add_without_drop' END]) AS reason
    FROM current_transactions t LEFT JOIN league_settings l ON l.league_id = t.league_id)
WHERE reason IS NOT NULL
