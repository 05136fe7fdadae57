"""yieldlens: fleet-scale solar inverter telemetry analytics on Spark.

Raw poll responses become typed, deduplicated readings; readings become a daily
energy rollup (the day's largest value of a counter that resets at local midnight);
the rollup and the readings feed month, year and headline reports that compare every
inverter with the same period a year earlier.  Everything is a DataFrame transform,
so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
