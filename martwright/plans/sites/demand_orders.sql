SELECT * FROM ({{located_orders}}) WHERE status = 'delivered'
