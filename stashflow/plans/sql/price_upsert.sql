-- uses: trailing_price_stats
SELECT id, name, avgPrice, STD, threshold FROM (
  SELECT cleanName AS id, cleanName AS name, avgPrice, STD, threshold,
         row_number() OVER (PARTITION BY cleanName ORDER BY ts DESC, seq DESC) AS rn
  FROM trailing_price_stats) WHERE rn = 1
UNION ALL
SELECT id, name, avgPrice, STD, threshold FROM price_board
WHERE id NOT IN (SELECT cleanName FROM trailing_price_stats)
