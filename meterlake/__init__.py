"""meterlake: taxi-trip lakehouse layers and reports as Spark DataFrame jobs.

Raw trip records flow through three stored layers (bronze, silver, gold):
lineage stamping, declarative quality rules with a quarantine, zone and
calendar enrichment, four aggregate marts, dashboard reports, serving-table
publishing and windowed health metrics over API request and stage-gauge logs.
Every operator is a function from DataFrames to a DataFrame built from
Spark's own functions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
