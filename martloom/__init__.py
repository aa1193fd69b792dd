"""martloom: a Spark-native loader and reporting engine for a B2B sales mart.

It takes daily extracts of companies, customers, products, prices and order
lines, quarantines bad rows, keeps type-1 dimensions with stable surrogate
keys, a type-2 price history and an upserted order fact, ingests web access
logs (batch or streaming), builds a calendar, keeps a run ledger and answers
the mart's reports. Every step is a DataFrame plan; nothing passes whole
through the driver.
"""

__version__ = "0.1.0"
