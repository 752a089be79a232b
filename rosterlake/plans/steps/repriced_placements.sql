-- uses: paid_placements, payout_schedule
SELECT placement, * EXCLUDE (placement) FROM paid_placements JOIN payout_schedule USING (placement)
