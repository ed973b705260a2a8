"""brushwork: estimates, sales attribution and marketing-spend analytics on Spark.

Export files of client estimates are loaded into a raw table, cleaned into a
typed table, checked against the business keys and rules, and reported on
against advertising spend. Every job is a function over Spark DataFrames.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
