WITH levels AS (
    SELECT 'ProviderId' AS "column", 1 AS col_rank, ProviderId AS level, CustomerId FROM transactions WHERE ProviderId IS NOT NULL
    UNION ALL SELECT 'ProductId', 2, ProductId, CustomerId FROM transactions WHERE ProductId IS NOT NULL
    UNION ALL SELECT 'ProductCategory', 3, ProductCategory, CustomerId FROM transactions WHERE ProductCategory IS NOT NULL
    UNION ALL SELECT 'ChannelId', 4, ChannelId, CustomerId FROM transactions WHERE ChannelId IS NOT NULL
    UNION ALL SELECT 'PricingStrategy', 5, CAST(PricingStrategy AS VARCHAR), CustomerId FROM transactions WHERE PricingStrategy IS NOT NULL
)
SELECT CustomerId, "column" || '_' || level AS feature, count(*)::BIGINT AS count
FROM levels WHERE CustomerId IS NOT NULL GROUP BY ALL
