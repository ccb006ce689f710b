WITH num AS (
    SELECT 'CountryCode' AS "column", 0 AS pos, TransactionId, ReceivedAt, CAST(CountryCode AS DOUBLE) AS value FROM transactions WHERE CountryCode IS NOT NULL
    UNION ALL SELECT 'Amount' AS "column", 1 AS pos, TransactionId, ReceivedAt, CAST(Amount AS DOUBLE) AS value FROM transactions WHERE Amount IS NOT NULL
    UNION ALL SELECT 'Value' AS "column", 2 AS pos, TransactionId, ReceivedAt, CAST(Value AS DOUBLE) AS value FROM transactions WHERE Value IS NOT NULL
    UNION ALL SELECT 'PricingStrategy' AS "column", 3 AS pos, TransactionId, ReceivedAt, CAST(PricingStrategy AS DOUBLE) AS value FROM transactions WHERE PricingStrategy IS NOT NULL
    UNION ALL SELECT 'FraudResult' AS "column", 4 AS pos, TransactionId, ReceivedAt, CAST(FraudResult AS DOUBLE) AS value FROM transactions WHERE FraudResult IS NOT NULL
),
rng AS (
    SELECT "column", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi_end
    FROM num GROUP BY "column"
),
g AS (SELECT "column", lo0, (hi_end - lo0) / 30.0 AS w, CAST(unnest(range(0, 30)) AS INTEGER) AS bin FROM rng)
SELECT g."column", g.bin, g.lo0 + g.bin * g.w AS lo, g.lo0 + g.bin * g.w + g.w AS hi,
    (SELECT count(*) FROM num n WHERE n."column" = g."column"
        AND n.value >= g.lo0 + g.bin * g.w AND (n.value < g.lo0 + g.bin * g.w + g.w OR (g.bin = 29)))::BIGINT AS count
FROM g ORDER BY g."column", g.bin
