SELECT i.id, i.itemName, i.price, p.avgPrice, p.STD, p.threshold
FROM item_board i JOIN price_board p ON i.itemName = p.id
