-- uses: loaded_transactions
SELECT league_id, season, transaction_id, week, player_id, adds[player_id] AS roster_id_to,
       CAST(NULL AS INTEGER) AS waiver_amount, drops[player_id] AS roster_id_from
FROM (SELECT *, unnest(map_keys(adds)) AS player_id FROM loaded_transactions WHERE type = 'trade')
WHERE map_contains(drops, player_id)
UNION ALL
SELECT league_id, season, transaction_id, week, NULL, leg.receiver, leg.amount, leg.sender
FROM (SELECT *, unnest(waiver_budget) AS leg FROM loaded_transactions
      WHERE type = 'trade' AND bids_count)
WHERE leg IS NOT NULL
