"""courtside: season-level basketball performance analytics on Apache Spark.

Landed game logs, box-score responses and award pages go in; cleaned logs,
season totals, efficiency and win-share ratings, a feature table, selection
labels, a random-forest forecast and a principal-component view come out.
Every step is a DataFrame transformation that runs distributed.
"""
