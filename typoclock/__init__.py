"""typoclock: measure how spelling in short posts varies with the author's local time of day.

The library is a set of plain functions over Spark DataFrames and Columns:

* ``sources``   read archive JSON lines, parsed post records and word lists; store
                and read back per-day outputs.
* ``functions`` column expressions for local time, text cleaning and the normal CDF.
* ``operators`` the study's relational steps: cohort selection, dictionary
                preparation, the fuzzy dictionary join, scoring, bucket means,
                pairing, signed ranks and the signed-rank test, plus reports.
* ``plans``     whole jobs over a data folder (one function per job).
* ``streaming`` the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
