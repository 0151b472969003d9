WITH speakers AS (
    SELECT DISTINCT ON (ordernumber) *, coalesce(payment_code, 'n.a') AS code,
           coalesce(payment_method, 'n.a') AS kind
    FROM ${staged_rows}
    WHERE ordernumber IN (SELECT orders_src_id FROM ce_orders)
      AND customercode IN (SELECT customers_src_id FROM ce_customers)
    ORDER BY ordernumber, feed, refresh_dt, code, customercode, kind, discount_code
), keyed AS (
    SELECT code AS payments_src_id,
           (SELECT min(order_id) FROM ce_orders WHERE orders_src_id = ordernumber) AS order_id,
           (SELECT min(cust_id) FROM ce_customers WHERE customers_src_id = customercode) AS cust_id,
           kind AS payment_type,
           (SELECT coalesce(min(discount_id), -1) FROM ce_discounts
            WHERE discounts_src_id = discount_code) AS discount_id,
           source_system, source_entity, ${load_time} AS insert_dt, ${load_time} AS update_dt
    FROM speakers
)
SELECT * FROM keyed ANTI JOIN ce_payments USING (payments_src_id, order_id)
