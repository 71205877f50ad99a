WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_department AS department FROM valid_events
    WHERE order_status = 'ABANDONED' AND order_id <> 0 AND product_department IS NOT NULL
), sized AS (
    SELECT *, (SELECT count(DISTINCT order_id) FROM items) AS all_carts,
           count(*) OVER (PARTITION BY department) AS alone
    FROM items
), grown AS (
    SELECT order_id, all_carts, [department] AS departments, alone / all_carts AS expected
    FROM sized WHERE alone >= 3 AND 500 * alone >= all_carts
    UNION ALL
    SELECT g.order_id, g.all_carts, list_append(g.departments, s.department), g.expected * s.alone / g.all_carts
    FROM grown g JOIN sized s ON s.order_id = g.order_id AND s.department > g.departments[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY g.departments, s.department) >= greatest(1500, g.all_carts)
)
SELECT departments, count(*) AS carts, carts / max(all_carts) AS support, support / max(expected) AS lift
FROM grown
GROUP BY departments
