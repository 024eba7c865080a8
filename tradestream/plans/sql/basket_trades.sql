SELECT * FROM trades WHERE ticker IN (SELECT ticker FROM ticker_basket)
