WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n FROM bonus_ranks
)
SELECT id, name, CAST(bonus_percent AS DECIMAL(19,5)) AS bonus_percent,
       CAST(min_payment_threshold AS DECIMAL(19,5)) AS min_payment_threshold
FROM counted
WHERE n = 1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
