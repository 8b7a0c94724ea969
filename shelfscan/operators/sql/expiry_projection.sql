-- Zero-floored expiry balance per product and event.
WITH s AS (
    SELECT *, CAST(sum(qty) OVER (PARTITION BY product_code
                                  ORDER BY transaction_date ASC NULLS LAST, sort_order)
                   AS BIGINT) AS running_total_v1
    FROM expiry_ledger_v
), m AS (
    SELECT *, min(running_total_v1) OVER (PARTITION BY product_code
                                          ORDER BY transaction_date ASC NULLS LAST, sort_order)
                AS min_running_total_v1
    FROM s
)
SELECT product_code, reference_number, qty, transaction_date, sort_order, running_total_v1,
       min_running_total_v1,
       CASE WHEN min_running_total_v1 < 0 THEN running_total_v1 - min_running_total_v1
            ELSE running_total_v1 END AS running_total_v2
FROM m
