"""nocturne: sleep-log analytics on Spark.

Turns care-home night notes (free text) or already-parsed sleep rows into a
table of sleep episodes, repairs overnight and future-dated entries, cuts each
person's history into six-month blocks and reports per-block averages, typical
sleep and wake times, interruption times and duration trends.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and the work is spread over the
cluster.
"""

__version__ = "0.1.0"
