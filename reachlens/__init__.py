"""reachlens: monthly debt-collection contact analytics on Spark.

From monthly portfolios of overdue accounts and logs of contact attempts,
the jobs clean inconsistent exports, profile every account's contacts and
report coverage, frequency, channel volume and outcomes, overall and per
collection agency.
"""
