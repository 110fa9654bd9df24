"""innkeep: reservation analytics on Spark.

Availability, admission without double booking, pricing and refunds, reports,
customer clean-up, delivery outbox and signed partner feeds, written as
DataFrame jobs that take whole tables (or streams) of requests at once.
"""

__version__ = "0.1.0"
