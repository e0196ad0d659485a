"""ledgerlens: Spark jobs for regional digital-payments extracts.

The package loads quarterly state and district extracts, cleans and joins them
into analysis tables, answers a catalogue of roll-up, ranking and growth
queries, audits data quality, normalises boundary features for maps, and keeps
current tables up to date from batches or streams. Every job is a DataFrame
plan; nothing is collected to the Spark driver except tiny metadata.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
