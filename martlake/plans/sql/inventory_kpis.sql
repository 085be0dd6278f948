-- uses: _star
, ledger AS (
    SELECT i.*, p.cost_price,
           CASE WHEN closing_stock IS NOT NULL
                THEN greatest(0, closing_stock + sold_stock + damaged_stock - received_stock) END AS opening_stock
    FROM inv i LEFT JOIN products p USING (product_id)
)
SELECT warehouse_id, snapshot_date, count(*) AS stock_rows,
       count(*) FILTER (closing_stock = 0) / nullif(count(closing_stock), 0) AS stock_out_rate,
       CAST(sum(sold_stock * cost_price) FILTER (closing_stock IS NOT NULL) AS DOUBLE)
           / nullif(CAST(sum((opening_stock + closing_stock) * cost_price) AS DOUBLE) / 2, 0) AS inventory_turnover
FROM ledger GROUP BY warehouse_id, snapshot_date
