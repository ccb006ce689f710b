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
)
SELECT TransactionId, ReceivedAt, TransactionStartTime, event_time, event_time IS NOT NULL AS valid FROM tx
