-- All units that store 5 sold.
SELECT sum(coalesce(units_sold, 0))::BIGINT AS units FROM receipt_lines WHERE store_id = 5
