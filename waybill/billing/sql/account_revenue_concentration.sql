WITH billable AS (
    SELECT h.*, shipping_cost::DECIMAL(18, 2) AS base, fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history h JOIN fuel_index USING (region)
    WHERE shipping_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
), accounts AS (
    SELECT account_id, sum(surcharge) AS surcharge, sum(base + surcharge) AS revenue
    FROM billable WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, surcharge::DOUBLE AS surcharge_total, revenue::DOUBLE AS invoice_total,
       row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM accounts WINDOW ranking AS (ORDER BY revenue DESC, account_id)
