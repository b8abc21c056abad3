SELECT i.id, i.itemName, i.price, p.avgPrice, p.STD
FROM item_board i JOIN price_board p ON i.itemName = p.id
WHERE i.price > 0 AND i.price < 999 AND lower(CAST(p.STD AS VARCHAR)) NOT LIKE '%nan%' AND i.price <= p.avgPrice - p.STD + 1e-9
