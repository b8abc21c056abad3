-- uses: sightings, dedup_copies
SELECT s.seq, s.ts, s.accountName, s.stashID, s.stashName, s.id, s.name, s.typeLine, s.note, s.league, s.x, s.y, s.icon, s.extra
FROM sightings s JOIN dedup_copies c ON s.seq = c.seq
WHERE c.copies = 4
