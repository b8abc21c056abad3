SELECT name, typeLine,
  CASE WHEN regexp_extract(concat(coalesce(name, ''), ' ', typeLine), '<<set:.+>><<set:.+>><<set:.+>>((?s:.*))', 1) <> ''
       THEN regexp_extract(concat(coalesce(name, ''), ' ', typeLine), '<<set:.+>><<set:.+>><<set:.+>>((?s:.*))', 1)
       ELSE concat(coalesce(name, ''), ' ', typeLine) END AS cleanName
FROM (SELECT DISTINCT name, typeLine FROM listings)
