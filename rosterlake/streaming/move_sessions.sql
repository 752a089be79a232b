WITH moves AS (
    SELECT DISTINCT league_id, roster_ids[1] AS roster_id, transaction_id,
           make_timestamp(epoch_us(created)) AS made
    FROM league_transactions WHERE type IN ('waiver', 'free_agent') AND roster_ids[1] IS NOT NULL
), marked AS (
    SELECT *, made > lag(made) OVER (PARTITION BY league_id, roster_id ORDER BY made)
                     + INTERVAL 30 MINUTE AS after_pause
    FROM moves
)
SELECT league_id, roster_id, min(made) AS first_move, max(made) AS last_move, count(*) AS moves
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY league_id, roster_id ORDER BY made)
                    AS sitting
      FROM marked)
GROUP BY league_id, roster_id, sitting
