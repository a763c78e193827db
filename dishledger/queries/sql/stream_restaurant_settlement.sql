SELECT * FROM restaurant_settlement
