-- uses: deals, priced_listings
-- Later listings of the deal's name within a day, those of its own item left out.
SELECT d.seq, d.ts, d.cleanName, d.price, count(p.seq) AS later_n, avg(p.price) AS later_avg, avg(p.price) / d.price AS ratio
FROM deals d
JOIN priced_listings o ON o.seq = d.seq
LEFT JOIN priced_listings p
  ON p.cleanName = d.cleanName AND p.id <> o.id AND p.ts > d.ts AND p.ts <= d.ts + INTERVAL 24 HOUR
GROUP BY d.seq, d.ts, d.cleanName, d.price
