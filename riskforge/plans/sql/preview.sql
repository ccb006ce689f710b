SELECT * FROM transactions ORDER BY TransactionId, ReceivedAt LIMIT 5
