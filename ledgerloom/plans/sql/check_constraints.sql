WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n FROM bonus_ranks
)
SELECT id, name, bonus_percent, min_payment_threshold, 'null_value' AS rule FROM counted
WHERE bonus_percent IS NULL OR min_payment_threshold IS NULL
UNION ALL
SELECT id, name, bonus_percent, min_payment_threshold, 'negative' FROM counted
WHERE bonus_percent < 0 OR min_payment_threshold < 0
UNION ALL
SELECT id, name, bonus_percent, min_payment_threshold, 'duplicate_key' FROM counted WHERE n > 1
