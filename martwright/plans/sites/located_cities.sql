SELECT * FROM shop_cities WHERE abs(lat) <= 90 AND abs(lon) <= 180
