-- uses: priced_listings
SELECT r.seq, r.cleanName, r.ts, r.price, count(*) AS n, avg(s.price) AS avgPrice,
       stddev_pop(s.price) AS STD, avg(s.price) - 2 * stddev_pop(s.price) AS threshold
FROM priced_listings r
JOIN priced_listings s
  ON s.cleanName = r.cleanName
 AND epoch_us(s.ts) >= (epoch_us(r.ts) // 3600000000 - 5) * 3600000000
 AND (s.ts < r.ts OR (s.ts = r.ts AND s.seq <= r.seq))
GROUP BY r.seq, r.cleanName, r.ts, r.price
