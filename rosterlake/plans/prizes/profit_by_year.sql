-- uses: users_table, usable_podium
WITH years AS (
    SELECT user_id, year, coalesce(joined, 0) AS leagues, coalesce(won, 0) AS paid
    FROM (SELECT user_id, season AS year, count(DISTINCT league_id) AS joined
          FROM users_table WHERE season IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT user_id, year, sum(payout) AS won FROM usable_podium
               WHERE payout > 0 AND user_id IN (SELECT user_id FROM users_table) GROUP BY ALL)
    USING (user_id, year)
)
SELECT user_id, year, leagues, CAST(paid AS DOUBLE) AS payout,
       CAST(paid - 35 * leagues AS DOUBLE) AS profit,
       CAST(sum(paid - 35 * leagues) OVER (PARTITION BY user_id ORDER BY year) AS DOUBLE) AS balance
FROM years
