-- uses: sightings
SELECT seq, ts, accountName, id, note, slot,
       CAST(CASE WHEN prev_slot IS NULL THEN 4 ELSE least(4, slot - prev_slot) END AS INTEGER) AS copies
FROM (
  SELECT seq, ts, accountName, id, note, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS slot,
         lag(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT)) OVER (
           PARTITION BY accountName, id, note ORDER BY ts, seq) AS prev_slot
  FROM sightings)
