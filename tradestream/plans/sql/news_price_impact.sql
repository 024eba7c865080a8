SELECT * FROM impacts
