WITH num AS (
    SELECT 'CountryCode' AS "column", 0 AS pos, TransactionId, ReceivedAt, CAST(CountryCode AS DOUBLE) AS value FROM transactions WHERE CountryCode IS NOT NULL
    UNION ALL SELECT 'Amount' AS "column", 1 AS pos, TransactionId, ReceivedAt, CAST(Amount AS DOUBLE) AS value FROM transactions WHERE Amount IS NOT NULL
    UNION ALL SELECT 'Value' AS "column", 2 AS pos, TransactionId, ReceivedAt, CAST(Value AS DOUBLE) AS value FROM transactions WHERE Value IS NOT NULL
    UNION ALL SELECT 'PricingStrategy' AS "column", 3 AS pos, TransactionId, ReceivedAt, CAST(PricingStrategy AS DOUBLE) AS value FROM transactions WHERE PricingStrategy IS NOT NULL
    UNION ALL SELECT 'FraudResult' AS "column", 4 AS pos, TransactionId, ReceivedAt, CAST(FraudResult AS DOUBLE) AS value FROM transactions WHERE FraudResult IS NOT NULL
),
box AS (
    SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM num GROUP BY "column"
),
fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM box
)
SELECT n."column", n.TransactionId, n.ReceivedAt, n.value
FROM num n JOIN fences f USING ("column") WHERE n.value < f.lo_fence OR n.value > f.hi_fence
