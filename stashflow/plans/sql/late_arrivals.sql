-- uses: sightings
SELECT seq, ts, high_ts, (epoch_us(high_ts) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
      FROM sightings)
WHERE high_ts > ts
