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
)
SELECT * FROM rfm
