WITH num AS (
    SELECT 'CountryCode' AS "column", 0 AS pos, TransactionId, ReceivedAt, CAST(CountryCode AS DOUBLE) AS value FROM transactions WHERE CountryCode IS NOT NULL
    UNION ALL SELECT 'Amount' AS "column", 1 AS pos, TransactionId, ReceivedAt, CAST(Amount AS DOUBLE) AS value FROM transactions WHERE Amount IS NOT NULL
    UNION ALL SELECT 'Value' AS "column", 2 AS pos, TransactionId, ReceivedAt, CAST(Value AS DOUBLE) AS value FROM transactions WHERE Value IS NOT NULL
    UNION ALL SELECT 'PricingStrategy' AS "column", 3 AS pos, TransactionId, ReceivedAt, CAST(PricingStrategy AS DOUBLE) AS value FROM transactions WHERE PricingStrategy IS NOT NULL
    UNION ALL SELECT 'FraudResult' AS "column", 4 AS pos, TransactionId, ReceivedAt, CAST(FraudResult AS DOUBLE) AS value FROM transactions WHERE FraudResult IS NOT NULL
),
st AS (
    SELECT "column", count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx FROM num
    GROUP BY "column" HAVING min(value) < max(value)
),
grid AS (
    SELECT "column", CAST(unnest(range(0, 200)) AS INTEGER) AS point, n, sd, mn, mx,
        sd * pow(n::DOUBLE, -0.2) AS h, (mx - mn) / 30.0 AS w FROM st
),
pts AS (SELECT *, CASE WHEN point = 199 THEN mx ELSE mn + point * ((mx - mn) / 199.0) END AS x FROM grid)
SELECT p."column", p.point, p.x,
    p.w * sum(exp(-0.5 * pow((p.x - v.value) / p.h, 2)) / (p.h * sqrt(2 * pi()))) AS density
FROM pts p JOIN num v ON v."column" = p."column"
GROUP BY p."column", p.point, p.x, p.w ORDER BY p."column", p.point
