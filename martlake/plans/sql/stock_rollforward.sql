-- stock_rollforward
-- uses: _star
SELECT inventory_id,
    CAST((CASE WHEN closing_stock + sold_stock + damaged_stock - received_stock < 0 THEN 0 ELSE closing_stock + sold_stock + damaged_stock - received_stock END) AS INTEGER) AS opening_stock,
    CAST(closing_stock + sold_stock + damaged_stock - (CASE WHEN closing_stock + sold_stock + damaged_stock - received_stock < 0 THEN 0 ELSE closing_stock + sold_stock + damaged_stock - received_stock END) AS INTEGER) AS received_stock,
    sold_stock, damaged_stock, closing_stock
FROM (SELECT DISTINCT * FROM inventory_snapshots)
