SELECT * FROM price_bars WHERE Date >= '2025-03-03'
