WITH speakers AS (
    SELECT DISTINCT ON (ordernumber) *
    FROM ${staged_rows}
    WHERE ordernumber IS NOT NULL AND quantity IS NOT NULL AND year(order_dt) BETWEEN 2022 AND 2025
    ORDER BY ordernumber, refresh_dt, feed, order_dt, quantity, productcode, customercode,
             discount_code
), keyed AS (
    SELECT ordernumber, order_dt, quantity, coalesce(v.prod_id, -1) AS prod_id,
           coalesce(v.price_each, 0)::DECIMAL(10, 2) AS price_each,
           (SELECT coalesce(min(cust_id), -1) FROM ce_customers
            WHERE customers_src_id = customercode) AS cust_id,
           (SELECT coalesce(min(discount_id), -1) FROM ce_discounts
            WHERE discounts_src_id = discount_code) AS discount_id
    FROM speakers LEFT JOIN ${current_products} v ON products_src_id = productcode
)
SELECT k.*,
       round(price_each::DECIMAL(22, 2) * quantity * (100 - coalesce(discount_rate, 0)::BIGINT)
             * 0.01, 2)::DECIMAL(28, 2) AS net_amount
FROM keyed k LEFT JOIN ce_discounts d ON d.discount_id = k.discount_id AND d.discount_id <> -1
