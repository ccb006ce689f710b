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
),
rfm AS (
    SELECT CustomerId,
        CAST(1 + floor((epoch_us((SELECT max(event_time) FROM tx)) - epoch_us(max(event_time))) / 86400000000.0) AS BIGINT) AS Recency,
        CAST(count(*) AS BIGINT) AS Frequency,
        CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Monetary
    FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId
),
stats_parts AS (
    SELECT CustomerId, count(*) AS rows_, count(Amount) AS Amount_n, sum(round(Amount * 10000)::HUGEINT) AS Amount_s1, sum(round(Amount * 10000)::HUGEINT * round(Amount * 10000)::HUGEINT) AS Amount_s2, min(Amount)::DOUBLE AS Amount_min, max(Amount)::DOUBLE AS Amount_max, count(Value) AS Value_n, sum(round(Value * 10000)::HUGEINT) AS Value_s1, sum(round(Value * 10000)::HUGEINT * round(Value * 10000)::HUGEINT) AS Value_s2, min(Value)::DOUBLE AS Value_min, max(Value)::DOUBLE AS Value_max, count(Hour) AS Hour_n, sum(Hour::HUGEINT) AS Hour_s1, sum(Hour::HUGEINT * Hour::HUGEINT) AS Hour_s2, min(Hour)::DOUBLE AS Hour_min, max(Hour)::DOUBLE AS Hour_max, count(Day) AS Day_n, sum(Day::HUGEINT) AS Day_s1, sum(Day::HUGEINT * Day::HUGEINT) AS Day_s2, min(Day)::DOUBLE AS Day_min, max(Day)::DOUBLE AS Day_max, count(Month) AS Month_n, sum(Month::HUGEINT) AS Month_s1, sum(Month::HUGEINT * Month::HUGEINT) AS Month_s2, min(Month)::DOUBLE AS Month_min, max(Month)::DOUBLE AS Month_max, count(WeekDay) AS WeekDay_n, sum(WeekDay::HUGEINT) AS WeekDay_s1, sum(WeekDay::HUGEINT * WeekDay::HUGEINT) AS WeekDay_s2, min(WeekDay)::DOUBLE AS WeekDay_min, max(WeekDay)::DOUBLE AS WeekDay_max, count(DayOfYear) AS DayOfYear_n, sum(DayOfYear::HUGEINT) AS DayOfYear_s1, sum(DayOfYear::HUGEINT * DayOfYear::HUGEINT) AS DayOfYear_s2, min(DayOfYear)::DOUBLE AS DayOfYear_min, max(DayOfYear)::DOUBLE AS DayOfYear_max, count(FraudResult) AS FraudResult_n, sum(FraudResult::HUGEINT) AS FraudResult_s1, sum(FraudResult::HUGEINT * FraudResult::HUGEINT) AS FraudResult_s2, min(FraudResult)::DOUBLE AS FraudResult_min, max(FraudResult)::DOUBLE AS FraudResult_max
    FROM cal WHERE CustomerId IS NOT NULL GROUP BY CustomerId
),
stats AS (
    SELECT CustomerId, coalesce(CASE WHEN Amount_n > 0 THEN Amount_s1::DOUBLE / 10000 END, 0)::DOUBLE AS Amount_sum, coalesce(CASE WHEN Amount_n > 0 THEN Amount_s1::DOUBLE / 10000 / Amount_n::DOUBLE END, 0)::DOUBLE AS Amount_mean, coalesce(CASE WHEN Amount_n >= 2 THEN sqrt(greatest((Amount_n::HUGEINT * Amount_s2 - Amount_s1 * Amount_s1)::DOUBLE / 100000000, 0) / (Amount_n::DOUBLE * (Amount_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS Amount_std, coalesce(Amount_min, 0)::DOUBLE AS Amount_min, coalesce(Amount_max, 0)::DOUBLE AS Amount_max, coalesce(CASE WHEN Value_n > 0 THEN Value_s1::DOUBLE / 10000 END, 0)::DOUBLE AS Value_sum, coalesce(CASE WHEN Value_n > 0 THEN Value_s1::DOUBLE / 10000 / Value_n::DOUBLE END, 0)::DOUBLE AS Value_mean, coalesce(CASE WHEN Value_n >= 2 THEN sqrt(greatest((Value_n::HUGEINT * Value_s2 - Value_s1 * Value_s1)::DOUBLE / 100000000, 0) / (Value_n::DOUBLE * (Value_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS Value_std, coalesce(Value_min, 0)::DOUBLE AS Value_min, coalesce(Value_max, 0)::DOUBLE AS Value_max, coalesce(CASE WHEN Hour_n > 0 THEN Hour_s1::DOUBLE / 1 / Hour_n::DOUBLE END, 0)::DOUBLE AS Hour_mean, coalesce(CASE WHEN Hour_n >= 2 THEN sqrt(greatest((Hour_n::HUGEINT * Hour_s2 - Hour_s1 * Hour_s1)::DOUBLE / 1, 0) / (Hour_n::DOUBLE * (Hour_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS Hour_std, coalesce(CASE WHEN Day_n > 0 THEN Day_s1::DOUBLE / 1 / Day_n::DOUBLE END, 0)::DOUBLE AS Day_mean, coalesce(CASE WHEN Day_n >= 2 THEN sqrt(greatest((Day_n::HUGEINT * Day_s2 - Day_s1 * Day_s1)::DOUBLE / 1, 0) / (Day_n::DOUBLE * (Day_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS Day_std, coalesce(CASE WHEN Month_n > 0 THEN Month_s1::DOUBLE / 1 / Month_n::DOUBLE END, 0)::DOUBLE AS Month_mean, coalesce(CASE WHEN Month_n >= 2 THEN sqrt(greatest((Month_n::HUGEINT * Month_s2 - Month_s1 * Month_s1)::DOUBLE / 1, 0) / (Month_n::DOUBLE * (Month_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS Month_std, coalesce(CASE WHEN WeekDay_n > 0 THEN WeekDay_s1::DOUBLE / 1 / WeekDay_n::DOUBLE END, 0)::DOUBLE AS WeekDay_mean, coalesce(CASE WHEN WeekDay_n >= 2 THEN sqrt(greatest((WeekDay_n::HUGEINT * WeekDay_s2 - WeekDay_s1 * WeekDay_s1)::DOUBLE / 1, 0) / (WeekDay_n::DOUBLE * (WeekDay_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS WeekDay_std, coalesce(CASE WHEN DayOfYear_n > 0 THEN DayOfYear_s1::DOUBLE / 1 / DayOfYear_n::DOUBLE END, 0)::DOUBLE AS DayOfYear_mean, coalesce(CASE WHEN DayOfYear_n >= 2 THEN sqrt(greatest((DayOfYear_n::HUGEINT * DayOfYear_s2 - DayOfYear_s1 * DayOfYear_s1)::DOUBLE / 1, 0) / (DayOfYear_n::DOUBLE * (DayOfYear_n::DOUBLE - 1.0))) END, 0)::DOUBLE AS DayOfYear_std, coalesce(CASE WHEN FraudResult_n > 0 THEN FraudResult_s1::DOUBLE / 1 END, 0)::DOUBLE AS FraudResult_sum, coalesce(CASE WHEN FraudResult_n > 0 THEN FraudResult_s1::DOUBLE / 1 / FraudResult_n::DOUBLE END, 0)::DOUBLE AS FraudResult_mean, rows_::DOUBLE AS Transaction_Count
    FROM stats_parts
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
),
lab AS (
    SELECT l.CustomerId, l.is_high_risk FROM labels l WHERE l.CustomerId IN (SELECT CustomerId FROM stats)
),
cls AS (SELECT is_high_risk AS c, count(*) AS n FROM lab GROUP BY 1),
base_q AS (SELECT c, n, n // 5 AS fl, n % 5 AS rem FROM cls),
ranked_q AS (SELECT *, row_number() OVER (ORDER BY rem DESC, c) AS r FROM base_q),
quota AS (
    SELECT c, fl + CASE WHEN r <= (SELECT CAST(ceil(sum(n) / 5.0) AS BIGINT) FROM cls) - (SELECT sum(fl) FROM base_q)
                        THEN 1 ELSE 0 END AS q
    FROM ranked_q
),
ordered AS (
    SELECT CustomerId, is_high_risk,
        row_number() OVER (PARTITION BY is_high_risk ORDER BY md5('42:' || CustomerId), CustomerId) - 1 AS rk
    FROM lab
),
split AS (
    SELECT o.CustomerId, o.is_high_risk, o.rk, q.q, CASE WHEN o.rk < q.q THEN 'test' ELSE 'train' END AS split
    FROM ordered o JOIN quota q ON q.c = o.is_high_risk
),
gw AS (
    SELECT s.CustomerId, sp.is_high_risk,
        round(1 / (1 + exp(-(-1 + 0.8 * Recency_z - 0.5 * Frequency_z - 0.5 * Monetary_z))), 2) AS score
    FROM scaled s JOIN split sp ON sp.CustomerId = s.CustomerId WHERE sp.split = 'test'
)
SELECT count(*)::BIGINT AS n,
    avg(CASE WHEN (score > 0.5)::INTEGER = is_high_risk THEN 1.0 ELSE 0.0 END) AS accuracy,
    coalesce(count(*) FILTER (WHERE score > 0.5 AND is_high_risk = 1) / nullif(count(*) FILTER (WHERE score > 0.5), 0), 0.0) AS precision,
    coalesce(count(*) FILTER (WHERE score > 0.5 AND is_high_risk = 1) / nullif(count(*) FILTER (WHERE is_high_risk = 1), 0), 0.0) AS recall,
    coalesce(2.0 * count(*) FILTER (WHERE score > 0.5 AND is_high_risk = 1)
             / nullif(count(*) FILTER (WHERE score > 0.5) + count(*) FILTER (WHERE is_high_risk = 1), 0), 0.0) AS f1
FROM gw
