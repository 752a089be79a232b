WITH added AS (
    SELECT transaction_id, unnest(map_keys(adds)) AS player_id,
           CAST(CAST(make_timestamp(epoch_us(created)) AS DATE) AS TIMESTAMP) AS midnight
    FROM league_transactions WHERE status = 'complete' AND type IN ('waiver', 'free_agent')
), counted AS (
    SELECT window_start, player_id, count(DISTINCT transaction_id) AS adds
    FROM (SELECT *, unnest([midnight, midnight - INTERVAL 1 DAY]) AS window_start FROM added)
    GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY adds DESC, player_id) AS INTEGER)
           AS place,
       player_id, adds
FROM counted QUALIFY place <= 10
