-- Three-measure ledger of the FIFO projection.
SELECT * FROM fifo_ledger_v
