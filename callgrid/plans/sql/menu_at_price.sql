-- menu_at_price
SELECT kind, price FROM menu WHERE price = 2.25
