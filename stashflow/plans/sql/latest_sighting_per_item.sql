-- uses: sightings
SELECT seq, ts, accountName, stashID, stashName, id, name, typeLine, note, league, x, y, icon, extra, sightings
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS sightings
      FROM sightings)
WHERE rn = 1
