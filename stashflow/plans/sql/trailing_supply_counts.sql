-- uses: eligible_listings
SELECT r.seq, r.typeLine, r.ts, count(*) AS count
FROM eligible_listings r
JOIN eligible_listings s
  ON s.typeLine = r.typeLine
 AND epoch_us(s.ts) >= (epoch_us(r.ts) // 3600000000 - 5) * 3600000000
 AND (s.ts < r.ts OR (s.ts = r.ts AND s.seq <= r.seq))
GROUP BY r.seq, r.typeLine, r.ts
