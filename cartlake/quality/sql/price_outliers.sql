SELECT row_id, product_department, item_price, median_price,
       CASE WHEN item_price > 16 * median_price THEN 'high'
            WHEN 16 * item_price < median_price THEN 'low' END AS direction
FROM (SELECT *, quantile_disc(item_price, 0.5) FILTER (item_price > 0 AND isfinite(item_price))
                    OVER (PARTITION BY product_department) AS median_price
      FROM valid_events)
WHERE direction IS NOT NULL
