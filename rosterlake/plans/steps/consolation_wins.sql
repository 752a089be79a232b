-- uses: usable_podium
SELECT user_id, count(*) AS consolation_wins, CAST(50 * count(*) AS DOUBLE) AS refund
FROM usable_podium
WHERE placement = 4
GROUP BY user_id
