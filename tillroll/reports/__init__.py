"""DataFrame-based reports on the sales feed, hold ledger, reference tables and revenue."""
