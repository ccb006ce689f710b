SELECT 'TransactionId' AS "column", CAST(0 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE TransactionId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'BatchId' AS "column", CAST(1 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE BatchId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'AccountId' AS "column", CAST(2 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE AccountId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'SubscriptionId' AS "column", CAST(3 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE SubscriptionId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'CustomerId' AS "column", CAST(4 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE CustomerId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'CurrencyCode' AS "column", CAST(5 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE CurrencyCode IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'CountryCode' AS "column", CAST(6 AS INTEGER) AS position, 'bigint' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE CountryCode IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'ProviderId' AS "column", CAST(7 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE ProviderId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'ProductId' AS "column", CAST(8 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE ProductId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'ProductCategory' AS "column", CAST(9 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE ProductCategory IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'ChannelId' AS "column", CAST(10 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE ChannelId IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'Amount' AS "column", CAST(11 AS INTEGER) AS position, 'double' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE Amount IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'Value' AS "column", CAST(12 AS INTEGER) AS position, 'double' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE Value IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'TransactionStartTime' AS "column", CAST(13 AS INTEGER) AS position, 'string' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE TransactionStartTime IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'PricingStrategy' AS "column", CAST(14 AS INTEGER) AS position, 'bigint' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE PricingStrategy IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'FraudResult' AS "column", CAST(15 AS INTEGER) AS position, 'bigint' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE FraudResult IS NULL)::BIGINT AS nulls FROM transactions
UNION ALL SELECT 'ReceivedAt' AS "column", CAST(16 AS INTEGER) AS position, 'timestamp' AS type, (SELECT count(*) FROM transactions)::BIGINT AS rows, count(*) FILTER (WHERE ReceivedAt IS NULL)::BIGINT AS nulls FROM transactions
