-- dim_warehouse
-- uses: _star
SELECT warehouse_sk, warehouse_id, warehouse_name, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state,
    CAST(NULL AS VARCHAR) AS country, CAST(NULL AS INTEGER) AS capacity, CAST(NULL AS VARCHAR) AS manager,
    CAST(NULL AS VARCHAR) AS warehouse_type, CAST(NULL AS DECIMAL(10,8)) AS latitude, CAST(NULL AS DECIMAL(11,8)) AS longitude
FROM d_warehouse
