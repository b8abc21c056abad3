-- uses: sightings, asking_prices
SELECT e.accountName, e.id, e.seq, e.ts, e.old_note, e.new_note, po.price AS old_price, pn.price AS new_price
FROM (SELECT accountName, id, seq, ts, note AS new_note,
             lag(note) OVER w AS old_note, row_number() OVER w AS rn
      FROM sightings WINDOW w AS (PARTITION BY accountName, id ORDER BY ts, seq)) e
LEFT JOIN asking_prices po ON po.note = e.old_note
LEFT JOIN asking_prices pn ON pn.note = e.new_note
WHERE e.rn > 1 AND e.old_note IS DISTINCT FROM e.new_note
