WITH num AS (
    SELECT 'CountryCode' AS "column", 0 AS pos, TransactionId, ReceivedAt, CAST(CountryCode AS DOUBLE) AS value FROM transactions WHERE CountryCode IS NOT NULL
    UNION ALL SELECT 'Amount' AS "column", 1 AS pos, TransactionId, ReceivedAt, CAST(Amount AS DOUBLE) AS value FROM transactions WHERE Amount IS NOT NULL
    UNION ALL SELECT 'Value' AS "column", 2 AS pos, TransactionId, ReceivedAt, CAST(Value AS DOUBLE) AS value FROM transactions WHERE Value IS NOT NULL
    UNION ALL SELECT 'PricingStrategy' AS "column", 3 AS pos, TransactionId, ReceivedAt, CAST(PricingStrategy AS DOUBLE) AS value FROM transactions WHERE PricingStrategy IS NOT NULL
    UNION ALL SELECT 'FraudResult' AS "column", 4 AS pos, TransactionId, ReceivedAt, CAST(FraudResult AS DOUBLE) AS value FROM transactions WHERE FraudResult IS NOT NULL
)
SELECT "column", count(*)::BIGINT AS count, avg(value) AS mean,
    CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM num GROUP BY "column", pos ORDER BY pos
