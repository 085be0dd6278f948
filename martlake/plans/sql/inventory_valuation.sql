-- inventory_valuation
-- uses: _star
SELECT i.inventory_id, i.product_id, i.closing_stock, i.reorder_level, p.cost_price,
    CAST(i.closing_stock * p.cost_price AS DECIMAL(15,2)) AS inventory_value,
    CASE WHEN i.closing_stock = 0 THEN 'Out of Stock' WHEN i.closing_stock <= i.reorder_level THEN 'Reorder' ELSE 'Healthy' END AS stock_status
FROM (SELECT DISTINCT * FROM inventory_snapshots) i LEFT JOIN products p USING (product_id)
