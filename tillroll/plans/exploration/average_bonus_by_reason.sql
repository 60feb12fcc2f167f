SELECT
    bonus_points_reason,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS average_bonus
FROM (
    SELECT
        bonus_points_reason,
        (sum(bonus_points_earned) * 100)::HUGEINT AS cents,
        count(bonus_points_earned) AS n
    FROM receipts
    GROUP BY ALL
)
