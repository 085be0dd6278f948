-- inventory_risk
-- uses: _star
SELECT f.inventory_id, w.warehouse_name, p.sku, f.closing_stock, f.inventory_value,
    CASE WHEN f.closing_stock = 0 THEN 'Out of Stock' WHEN f.closing_stock < 50 THEN 'Low Stock' ELSE 'Healthy' END AS stock_status
FROM f_inventory f JOIN d_warehouse w USING (warehouse_sk) JOIN d_product p USING (product_sk)
WHERE f.date_sk = (SELECT max(date_sk) FROM f_inventory)
