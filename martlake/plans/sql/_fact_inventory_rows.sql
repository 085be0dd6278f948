-- fact_inventory_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT i.inventory_id, CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_sk, w.warehouse_sk, dp.product_sk,
    CAST((CASE WHEN i.closing_stock + i.sold_stock + i.damaged_stock - i.received_stock < 0 THEN 0 ELSE i.closing_stock + i.sold_stock + i.damaged_stock - i.received_stock END) AS INTEGER) AS opening_stock,
    CAST(i.closing_stock + i.sold_stock + i.damaged_stock
         - (CASE WHEN i.closing_stock + i.sold_stock + i.damaged_stock - i.received_stock < 0 THEN 0 ELSE i.closing_stock + i.sold_stock + i.damaged_stock - i.received_stock END) AS INTEGER) AS received_stock,
    i.sold_stock, i.damaged_stock, i.closing_stock,
    CAST(i.closing_stock * dp.cost_price AS DECIMAL(15,2)) AS inventory_value
FROM inv i LEFT JOIN d_warehouse w USING (warehouse_id) LEFT JOIN d_product dp USING (product_id)
