WITH ${facts},
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM facts),
grid AS (
    SELECT DISTINCT (month + to_months(step))::DATE AS month, item_id
    FROM dated, (VALUES (-1), (0), (1)) steps(step)
),
months AS (
    SELECT month, item_id,
           coalesce(sum(payment_amount) FILTER (payment_amount > 0 AND quantity > 0), 0) AS sales,
           coalesce(sum(quantity) FILTER (payment_amount > 0 AND quantity > 0), 0) AS units,
           coalesce(sum(payment_amount) FILTER (payment_amount < 0), 0) AS refunds,
           coalesce(sum(payment_amount), 0) AS revenue,
           count(id) AS fact_count
    FROM grid LEFT JOIN dated USING (month, item_id)
    GROUP BY ALL
),
changes AS (
    SELECT b.month AS month_start, b.item_id,
           b.revenue - a.revenue AS revenue_change,
           b.sales - a.sales AS sales_change,
           b.refunds - a.refunds AS refund_change,
           a.units > 0 AND b.units > 0 AS sold_in_both,
           if(
               sold_in_both,
               sign(b.units - a.units) * (
                   (2 * abs(b.units - a.units) * (a.sales * 100)::HUGEINT + a.units) // (2 * a.units)
               ),
               0
           )::DECIMAL(36, 0) * 0.01 AS volume
    FROM months a JOIN months b ON b.item_id = a.item_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.fact_count + b.fact_count > 0
      AND b.month > (SELECT min(month) FROM dated) AND b.month <= (SELECT max(month) FROM dated)
)
SELECT month_start, item_id,
       revenue_change::DECIMAL(20, 2) AS revenue_change,
       volume::DECIMAL(38, 2) AS volume_effect,
       if(sold_in_both, sales_change - volume, 0)::DECIMAL(38, 2) AS price_effect,
       if(sold_in_both, 0, sales_change)::DECIMAL(20, 2) AS assortment_effect,
       refund_change::DECIMAL(20, 2) AS refund_effect,
       (revenue_change - sales_change - refund_change)::DECIMAL(20, 2) AS other_effect
FROM changes
