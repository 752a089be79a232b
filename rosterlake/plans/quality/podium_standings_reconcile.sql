WITH compared AS (
    SELECT user_id, year, placement,
           coalesce(p.n, 0) AS podium_rows, coalesce(s.n, 0) AS standings_rows,
           CAST(coalesce(p.paid, 0) AS DOUBLE) AS podium_payout,
           CAST(coalesce(s.paid, 0) AS DOUBLE) AS standings_payout
    FROM (SELECT user_id, year, placement, count(*) AS n, sum(payout) AS paid
          FROM podium GROUP BY ALL) p
    FULL JOIN (SELECT user_id, year, placement, count(*) AS n, sum(payout) AS paid
               FROM standings GROUP BY ALL) s USING (user_id, year, placement)
)
SELECT *, CASE WHEN standings_rows = 0 THEN 'only_podium'
               WHEN podium_rows = 0 THEN 'only_standings'
               WHEN podium_rows <> standings_rows THEN 'count'
               ELSE 'payout' END AS issue
FROM compared
WHERE user_id IS NOT NULL AND year >= 2019 AND placement IN (1, 2, 3)
  AND (podium_rows <> standings_rows OR podium_payout <> standings_payout)
