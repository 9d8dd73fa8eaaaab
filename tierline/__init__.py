"""tierline: lifecycle management for large date-partitioned tables on Spark.

A managed table is sliced into calendar-aligned ranges kept as Spark catalog
partitions.  Declarative policies create, align, merge, move, archive and drop
those ranges as Spark jobs, and the calendar, interval and audit operators the
jobs rest on are exposed as DataFrame transformations.
"""

__version__ = "0.1.0"
