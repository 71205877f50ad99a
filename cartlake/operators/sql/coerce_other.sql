SELECT row_id, unit_price, is_gift, ship_date,
       list_filter([if(raw.unit_price IS NOT NULL AND unit_price IS NULL, 'unit_price', NULL),
                    if(raw.is_gift IS NOT NULL AND is_gift IS NULL, 'is_gift', NULL),
                    if(raw.ship_date IS NOT NULL AND ship_date IS NULL, 'ship_date', NULL)],
                   lambda name: name IS NOT NULL) AS failed_columns
FROM checked_export
