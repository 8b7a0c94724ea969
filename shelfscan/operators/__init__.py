"""DataFrame-to-DataFrame operators: ledgers, running balances, FIFO projection, reports."""
