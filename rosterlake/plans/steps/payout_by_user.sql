-- uses: usable_podium
SELECT user_id, CAST(sum(payout) AS DOUBLE) AS payout
FROM usable_podium
WHERE payout > 0
GROUP BY user_id
