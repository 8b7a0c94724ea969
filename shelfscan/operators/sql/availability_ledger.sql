-- Signed ledger: receipts positive, customer orders negative.
SELECT * FROM availability_ledger_v
