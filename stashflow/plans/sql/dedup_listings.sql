-- uses: sightings
SELECT seq, ts, accountName, stashID, stashName, id, name, typeLine, note, league, x, y, icon, extra
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY accountName, id, note, floor(epoch_us(ts) / 300000000)
      ORDER BY ts, seq) AS rn
  FROM sightings)
WHERE rn = 1
