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
cal AS (
    SELECT *,
        hour(event_time AT TIME ZONE 'UTC') AS Hour,
        day(event_time AT TIME ZONE 'UTC') AS Day,
        month(event_time AT TIME ZONE 'UTC') AS Month,
        isodow(event_time AT TIME ZONE 'UTC') - 1 AS WeekDay,
        dayofyear(event_time AT TIME ZONE 'UTC') AS DayOfYear
    FROM tx
)
SELECT TransactionId, ReceivedAt, event_time, Hour::INTEGER AS Hour, Day::INTEGER AS Day, Month::INTEGER AS Month, WeekDay::INTEGER AS WeekDay, DayOfYear::INTEGER AS DayOfYear FROM cal
