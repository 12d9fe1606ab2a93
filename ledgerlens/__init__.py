"""ledgerlens: vendor spend alerts from invoice ledgers, built on Spark DataFrames.

The library turns invoice headers and their line items into a feed of alerts:
vendors that bill again after a long silence, invoices that cover future service
periods, months of unusually high spend, and monthly or quarterly invoices that are
overdue. Every step is a lazy DataFrame-to-DataFrame function made of built-in Spark
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["schema"]
