SELECT DISTINCT ON (order_id) * FROM ce_payments ORDER BY order_id, payment_id
