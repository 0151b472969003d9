-- Priced orders with their first payment and its discount.
SELECT o.*, p.cust_id,
       coalesce(d.discounts_src_id, 'n.a.') AS discount_code,
       round(gross * (100 - coalesce(d.discount_rate, 0)::BIGINT) * 0.01, 2) AS net
FROM ${priced_orders} o
JOIN ${first_payments} p ON p.order_id = o.order_id
LEFT JOIN ce_discounts d ON d.discount_id = p.discount_id AND d.discount_id <> -1
