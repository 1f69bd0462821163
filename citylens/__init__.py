"""citylens: retail prices by city joined with social-network user profiles, on Spark.

The library is a set of DataFrame functions.  ``sources`` reads the tables and
writes the reports, ``functions`` holds column expressions (exact rounding, ages,
price cleaning, line parsing), ``operators`` holds the report and analysis steps,
``plans`` chains them into whole runs and named jobs, and ``streaming`` keeps
results current while rows arrive.
"""

__version__ = "0.1.0"
