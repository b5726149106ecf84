"""kerbside: profile, check, clean and enrich related collision tables on Spark.

The library is a set of DataFrame-in, DataFrame-out operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), batch
jobs assembled from them (``plans``) and incremental versions of the prepare
job (``streaming``).  Everything runs as Spark plans; only report-sized
results ever reach the Python driver.
"""

__all__ = ["spec"]
