WITH RECURSIVE levels AS (
    SELECT 'ProviderId' AS "column", 1 AS col_rank, ProviderId AS level, CustomerId FROM transactions WHERE ProviderId IS NOT NULL
    UNION ALL SELECT 'ProductId', 2, ProductId, CustomerId FROM transactions WHERE ProductId IS NOT NULL
    UNION ALL SELECT 'ProductCategory', 3, ProductCategory, CustomerId FROM transactions WHERE ProductCategory IS NOT NULL
    UNION ALL SELECT 'ChannelId', 4, ChannelId, CustomerId FROM transactions WHERE ChannelId IS NOT NULL
    UNION ALL SELECT 'PricingStrategy', 5, CAST(PricingStrategy AS VARCHAR), CustomerId FROM transactions WHERE PricingStrategy IS NOT NULL
),
vocabulary AS (
    SELECT "column", level, count(*)::BIGINT AS transactions,
        lower(regexp_replace(level, '^\s+|\s+$', '', 'g')) AS spelling,
        regexp_replace(level, '[^0-9]', '', 'g') AS digits
    FROM levels GROUP BY "column", level
),
links AS (
    SELECT a."column", a.level, b.level AS other
    FROM vocabulary a JOIN vocabulary b ON a."column" = b."column" AND a.digits = b.digits
    WHERE a.level = b.level OR (a."column" <> 'PricingStrategy' AND levenshtein(a.spelling, b.spelling) <= 1)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r."column", r.level, l.other FROM reached r JOIN links l ON l."column" = r."column" AND l.level = r.other
)
SELECT r."column", r.level, first(v.level ORDER BY v.transactions DESC, v.level) AS canonical_level,
    (SELECT transactions FROM vocabulary o WHERE o."column" = r."column" AND o.level = r.level) AS transactions
FROM reached r JOIN vocabulary v ON v."column" = r."column" AND v.level = r.other
GROUP BY r."column", r.level
