WITH starts AS (
    FROM valid_events WHERE order_status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, row_id) = 1
), checkouts AS (
    SELECT *, (SELECT min(e.order_date) FROM valid_events e
               WHERE e.order_id = s.order_id AND e.order_status = 'CHECKOUT'
                 AND e.order_date >= s.order_date) AS checkout
    FROM starts s
), payments AS (
    SELECT *, EXISTS (FROM valid_events e
                      WHERE e.order_id = c.order_id AND e.order_status = 'COMPLETED'
                        AND e.order_date >= c.checkout) AS pays
    FROM checkouts c
)
SELECT date_trunc('week', order_date)::DATE AS week, device, count(*) AS started, count(checkout) AS checked_out,
       count(*) FILTER (pays) AS paid, paid / started AS conversion
FROM payments
GROUP BY week, device
