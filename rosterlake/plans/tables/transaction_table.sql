-- uses: loaded_transactions
SELECT transaction_id, league_id, season, week, type, status,
       make_timestamp(epoch_us(created)) AS created,
       CAST(coalesce(len(roster_ids), 0) AS INTEGER) AS roster_count,
       CAST(coalesce(cardinality(adds), 0) AS INTEGER) AS add_count,
       CAST(coalesce(cardinality(drops), 0) AS INTEGER) AS drop_count,
       CAST(coalesce(len(waiver_budget), 0) AS INTEGER) AS budget_count
FROM loaded_transactions
