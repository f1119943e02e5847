"""careledger: finance reporting for visit-based care services on Apache Spark.

Turns visit exports, payroll cost lines, funder claims and invoice lines into
claim-priced visits, profit per shift, wage allocations by ledger account and
business class, member revenue and purchases, and reconciliation reports.
"""

__version__ = "0.1.0"
