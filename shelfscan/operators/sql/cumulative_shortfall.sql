-- Cumulative unmet demand of the availability balance, as a number <= 0.
WITH s AS (
    SELECT *, CAST(sum(qty) OVER (PARTITION BY product_code
                                  ORDER BY transaction_date ASC NULLS LAST, sort_order)
                   AS BIGINT) AS running_total_v1
    FROM availability_ledger_v
)
SELECT product_code, reference_number, qty, transaction_date, sort_order,
       least(min(running_total_v1) OVER (PARTITION BY product_code
                                         ORDER BY transaction_date ASC NULLS LAST, sort_order),
             0) AS cumulative_shortfall
FROM s
