"""wearline: remaining-useful-life analytics for machine fleets on Spark.

The library turns per-cycle sensor histories into labelled, smoothed and
scaled feature tables, trains and tunes MLlib models of remaining life and
of the alarm zone, and reports model quality per unit, per fleet and across
the whole fleet.  Every function takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
