-- uses: deals
SELECT cleanName, CAST(rank AS INTEGER) AS rank, seq, ts, price, avgPrice, depth
FROM (SELECT *, (avgPrice - price) / avgPrice AS depth,
             row_number() OVER (PARTITION BY cleanName ORDER BY round((avgPrice - price) / avgPrice, 12) DESC, ts, seq) AS rank
      FROM deals)
WHERE rank <= 5
