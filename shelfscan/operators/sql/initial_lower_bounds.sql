-- First-round bounds: each bound computed as if the other were zero.
WITH rt AS (
    SELECT *,
           CAST(sum(produced_qty) OVER w AS BIGINT) AS rt_produced,
           CAST(sum(ordered_qty) OVER w AS BIGINT) AS rt_ordered,
           CAST(sum(potential_waste_qty) OVER w AS BIGINT) AS rt_potential_waste
    FROM fifo_ledger_v
    WINDOW w AS (PARTITION BY product_code
                 ORDER BY transaction_date ASC NULLS LAST, sort_order, reference_number)
)
SELECT *,
       CAST(greatest(0, -min(rt_produced - rt_ordered) OVER w) AS BIGINT) AS lb_rt_missed_sales,
       CAST(greatest(0, -min(rt_ordered - rt_potential_waste) OVER w) AS BIGINT) AS lb_rt_waste
FROM rt
WINDOW w AS (PARTITION BY product_code
             ORDER BY transaction_date ASC NULLS LAST, sort_order, reference_number)
