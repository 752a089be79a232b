-- uses: free_agent_table
SELECT league_id, week, player_add AS player_id, count(*) AS claims,
       count(DISTINCT roster_id) AS rosters, count(*) FILTER (status = 'complete') AS winners,
       max(bid) FILTER (status = 'complete') AS winning_bid,
       max(bid) FILTER (status = 'failed') AS best_losing_bid,
       CAST(winning_bid AS BIGINT) - best_losing_bid AS overpay
FROM free_agent_table
WHERE type = 'waiver' AND status IN ('complete', 'failed')
  AND player_add IS NOT NULL AND roster_id IS NOT NULL
GROUP BY league_id, week, player_add
HAVING count(DISTINCT roster_id) >= 2
