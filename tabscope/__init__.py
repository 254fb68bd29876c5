"""tabscope: automated exploratory data analysis as Spark jobs.

Every analysis is a function that takes a Spark DataFrame (plus column names
and parameters) and returns a long-form DataFrame. The heavy lifting is
expressed with the DataFrame API so Catalyst can prune columns, push filters
into the scan and pick the physical join and aggregation strategies. Only
bounded metadata (column lists, level lists, bin edges) ever reaches the
Spark driver.
"""

__version__ = "0.1.0"
