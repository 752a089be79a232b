-- uses: usable_podium
SELECT * REPLACE (CAST(payout AS DOUBLE) AS payout) FROM usable_podium WHERE payout > 0
