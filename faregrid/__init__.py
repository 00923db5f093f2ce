"""faregrid: taxi-trip analytics on Spark.

Raw trip records of two fleets are unified, decoded and cleaned into a fact
table partitioned by pickup date; the fact table is kept current by batch or
streaming loads, checked for quality and freshness, and summarised by a set
of revenue, earnings, demand, speed and fleet-migration reports.  Every job
is a function over DataFrames, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
