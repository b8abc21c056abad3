-- uses: eligible_listings
SELECT cleanName AS name, 'unpriced' AS kind, count(*) AS listings
FROM eligible_listings WHERE cleanName NOT IN (SELECT id FROM price_board) GROUP BY cleanName
UNION ALL
SELECT id AS name, 'stale' AS kind, 0 AS listings
FROM price_board WHERE id NOT IN (SELECT cleanName FROM eligible_listings)
