SELECT id, name, bonus_percent, min_payment_threshold
FROM loyalty_ranks
WHERE name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0
QUALIFY read_ts = max(read_ts) OVER (PARTITION BY id)
