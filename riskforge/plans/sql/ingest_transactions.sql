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
cur AS (
    SELECT * FROM tx QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY ReceivedAt DESC) = 1
),
checked AS (
    SELECT *, list_filter([CASE WHEN CustomerId IS NULL THEN 'null_customer' END,
                           CASE WHEN event_time IS NULL THEN 'bad_time' END,
                           CASE WHEN Amount IS NULL THEN 'null_amount' END,
                           CASE WHEN Value IS NULL THEN 'null_value' END], lambda x: x IS NOT NULL) AS reasons
    FROM cur
)
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId,
    ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult, ReceivedAt, event_time
FROM checked WHERE len(reasons) = 0
