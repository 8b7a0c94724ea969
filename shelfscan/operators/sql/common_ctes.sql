-- Shared CTEs for the reference queries (DuckDB dialect): distinct usable movement rows, the
-- production expiry join, and the three ledgers. Each query's SQL follows these.
u_stock AS (
    SELECT DISTINCT * FROM stock_batches
    WHERE product_code IS NOT NULL AND batch_number IS NOT NULL AND qty IS NOT NULL
      AND qty >= 0 AND production_date IS NOT NULL
      AND NOT coalesce(expiration_date < production_date, false)
),
u_production AS (
    SELECT DISTINCT * FROM production_orders
    WHERE product_code IS NOT NULL AND production_order_number IS NOT NULL AND qty IS NOT NULL
      AND qty >= 0 AND production_date IS NOT NULL
),
u_orders AS (
    SELECT DISTINCT * FROM customer_orders
    WHERE product_code IS NOT NULL AND customer_order_number IS NOT NULL AND qty IS NOT NULL
      AND qty >= 0 AND delivery_date IS NOT NULL
),
u_production_expiry AS (
    SELECT po.product_code, po.production_order_number, po.qty, po.production_date,
           p.shelf_life_days,
           CASE WHEN p.shelf_life_days >= 0
                THEN CAST(po.production_date + CAST(p.shelf_life_days AS INTEGER) AS DATE)
           END AS expiration_date
    FROM u_production po LEFT JOIN products p ON po.product_code = p.product_code
),
availability_ledger_v AS (
    SELECT product_code, batch_number AS reference_number, qty,
           production_date AS transaction_date, 0 AS sort_order FROM u_stock
    UNION ALL
    SELECT product_code, production_order_number, qty, production_date, 0 FROM u_production
    UNION ALL
    SELECT product_code, customer_order_number, -qty, delivery_date, 1 FROM u_orders
),
expiry_ledger_v AS (
    SELECT product_code, customer_order_number AS reference_number, qty,
           delivery_date AS transaction_date, 0 AS sort_order FROM u_orders
    UNION ALL
    SELECT product_code, batch_number, -qty, expiration_date, 1 FROM u_stock
    UNION ALL
    SELECT product_code, production_order_number, -qty, expiration_date, 1
    FROM u_production_expiry
),
fifo_ledger_v AS (
    SELECT product_code, batch_number AS reference_number, qty AS produced_qty,
           CAST(0 AS BIGINT) AS ordered_qty, CAST(0 AS BIGINT) AS potential_waste_qty,
           production_date AS transaction_date, 0 AS sort_order FROM u_stock
    UNION ALL
    SELECT product_code, production_order_number, qty, 0, 0, production_date, 1
    FROM u_production
    UNION ALL
    SELECT product_code, customer_order_number, 0, qty, 0, delivery_date, 2 FROM u_orders
    UNION ALL
    SELECT product_code, 'WASTE ' || batch_number, 0, 0, qty, expiration_date, 3 FROM u_stock
    UNION ALL
    SELECT product_code, 'WASTE ' || production_order_number, 0, 0, qty, expiration_date, 4
    FROM u_production_expiry
)
