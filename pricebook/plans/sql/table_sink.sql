SELECT DISTINCT * FROM prices
