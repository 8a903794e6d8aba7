"""Podium: Spark-native analytics for athlete-level results of multi-sport competitions.

Sub-packages:

- ``podium.sources``: table readers, delimited files and delivered result files.
- ``podium.functions``: shared column expressions (country cleaning, medal tests, rounding).
- ``podium.operators``: table operators (deterministic top-k, cleaning and imputation).
- ``podium.plans``: the reports and cleaning jobs, each a function from DataFrames to a DataFrame.
- ``podium.streaming``: continuous ingestion of result files and medal decisions.
- ``podium.jobs``: the reports bound to the tables in a folder.
"""
