-- Signed ledger: customer orders positive, expiring batches negative.
SELECT * FROM expiry_ledger_v
