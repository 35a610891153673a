SELECT order_id, array_to_string(stores, ',') AS signature, segment, item_rows FROM $us_order_stores
