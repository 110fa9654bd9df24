"""Ready-made reports and batch jobs: each takes ``(spark, base)`` where ``base``
is a snapshot folder, reads the tables it needs and returns a DataFrame.

The parameters of the standard runs (report dates, ``as_of`` instants) are
module constants next to each job, so a scheduler can call these directly or
call the operators underneath with its own values.
"""
