WITH tx AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN timezone('UTC', try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ'))
            WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN timezone('UTC', try_strptime(TransactionStartTime, '%Y-%m-%d %H:%M:%S'))
            WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                THEN try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%S%z')
        END AS event_time
    FROM transactions
),
rfm AS (
    SELECT CustomerId,
        CAST(1 + floor((epoch_us((SELECT max(event_time) FROM tx)) - epoch_us(max(event_time))) / 86400000000.0) AS BIGINT) AS Recency,
        CAST(count(*) AS BIGINT) AS Frequency,
        CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Monetary
    FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
),
scaled AS (
    SELECT CustomerId, Recency, Frequency, Monetary,
        CASE WHEN stddev_pop(Recency) OVER () = 0 THEN 0.0 ELSE (Recency - avg(Recency) OVER ()) / stddev_pop(Recency) OVER () END AS Recency_z,
        CASE WHEN stddev_pop(Frequency) OVER () = 0 THEN 0.0 ELSE (Frequency - avg(Frequency) OVER ()) / stddev_pop(Frequency) OVER () END AS Frequency_z,
        CASE WHEN stddev_pop(Monetary) OVER () = 0 THEN 0.0 ELSE (Monetary - avg(Monetary) OVER ()) / stddev_pop(Monetary) OVER () END AS Monetary_z
    FROM rfm WHERE Recency IS NOT NULL
),
dist AS (
    SELECT *,
        (Recency_z - 1.5) ^ 2 + (Frequency_z + 1) ^ 2 + (Monetary_z + 1) ^ 2 AS d0,
        (Recency_z - 0) ^ 2 + (Frequency_z + 0.5) ^ 2 + (Monetary_z + 0.5) ^ 2 AS d1,
        (Recency_z + 0.3) ^ 2 + (Frequency_z - 1) ^ 2 + (Monetary_z - 1) ^ 2 AS d2
    FROM scaled
),
members AS (
    SELECT *, least(d0, d1, d2) AS distance,
        CAST(CASE WHEN d0 = least(d0, d1, d2) THEN 0 WHEN d1 = least(d0, d1, d2) THEN 1 ELSE 2 END AS INTEGER) AS Cluster
    FROM dist
),
profile AS (
    SELECT Cluster, count(*)::BIGINT AS customers, avg(Recency)::DOUBLE AS Recency_mean,
        avg(Frequency)::DOUBLE AS Frequency_mean, avg(Monetary)::DOUBLE AS Monetary_mean,
        (avg(Recency) - avg(Frequency) - avg(Monetary))::DOUBLE AS RiskScore
    FROM members GROUP BY Cluster
),
risky AS (
    SELECT Cluster FROM profile ORDER BY RiskScore DESC, Cluster ASC LIMIT 1
),
labels AS (
    SELECT CustomerId, Recency, Frequency, Monetary, Cluster,
        CAST(Cluster = (SELECT Cluster FROM risky) AS INTEGER) AS is_high_risk
    FROM members
)
SELECT CustomerId, Cluster, distance FROM members
