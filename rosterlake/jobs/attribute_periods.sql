-- uses: catalog_entries
WITH snapshots AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS number
    FROM (SELECT DISTINCT fetched_at FROM player_docs)
), runs AS (
    SELECT player_id, team, position, injury_status, min(fetched_at) AS began, max(number) AS last
    FROM (SELECT *, number - row_number() OVER (
                     PARTITION BY player_id, team, position, injury_status ORDER BY number) AS run
          FROM catalog_entries JOIN snapshots USING (fetched_at))
    GROUP BY player_id, team, position, injury_status, run
)
SELECT player_id, make_timestamp(epoch_us(began)) AS valid_from,
       make_timestamp(epoch_us(s.fetched_at)) AS valid_to, team, position, injury_status
FROM runs LEFT JOIN snapshots s ON s.number = runs.last + 1
