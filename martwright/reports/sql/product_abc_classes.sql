WITH products AS (
    SELECT products_src_id, sum(gross) AS gross_amount
    FROM ${priced_orders} WHERE prod_id <> -1
    GROUP BY products_src_id HAVING gross_amount > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(gross_amount) OVER ranking AS so_far,
           sum(gross_amount) OVER () AS total
    FROM products
    WINDOW ranking AS (ORDER BY gross_amount DESC, products_src_id)
)
SELECT products_src_id, gross_amount, place, so_far / total AS cumulative_share,
       CASE WHEN so_far - gross_amount < 0.80 * total THEN 'A'
            WHEN so_far - gross_amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
