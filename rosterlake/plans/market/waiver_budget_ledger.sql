-- uses: free_agent_table, completed_trade_legs
WITH flows AS (
    SELECT league_id, roster_id, week, 'spent' AS flow, bid AS amount
    FROM free_agent_table WHERE type = 'waiver' AND status = 'complete'
    UNION ALL
    SELECT league_id, roster_id_from, week, 'sent', waiver_amount FROM completed_trade_legs
    UNION ALL
    SELECT league_id, roster_id_to, week, 'received', waiver_amount FROM completed_trade_legs
), weekly AS (
    SELECT league_id, roster_id, week,
           CAST(coalesce(sum(amount) FILTER (flow = 'spent'), 0) AS BIGINT) AS spent,
           CAST(coalesce(sum(amount) FILTER (flow = 'sent'), 0) AS BIGINT) AS sent,
           CAST(coalesce(sum(amount) FILTER (flow = 'received'), 0) AS BIGINT) AS received
    FROM flows WHERE roster_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(received - sent - spent) OVER (PARTITION BY league_id, roster_id ORDER BY week)
               AS BIGINT) AS running_net
FROM weekly
