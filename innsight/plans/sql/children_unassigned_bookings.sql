SELECT id, hotel_id FROM bookings WHERE srch_children_cnt IS NULL
