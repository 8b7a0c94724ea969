"""shelfscan: zero-floored running balances and FIFO projections of perishable stock on Spark.

Every operator is a DataFrame-to-DataFrame function. Inputs are the four planning tables
(products, stock_batches, production_orders, customer_orders); outputs are ledgers, running
balances, per-event FIFO projections and the reports built on them.
"""

__version__ = "0.1.0"
