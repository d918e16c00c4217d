SELECT request_id, place, order_detail_id, order_id, user_id, sku_name, sku_price, user_gender, user_age, user_level
FROM search_hits WHERE startpage >= 1 AND page_size >= 1 AND (place - 1) // greatest(page_size, 1) + 1 = startpage
