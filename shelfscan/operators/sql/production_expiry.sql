-- Usable production orders with shelf life and expiry date.
SELECT * FROM u_production_expiry
