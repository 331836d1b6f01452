"""riskline: batch fraud scoring on Spark DataFrames.

Raw transaction and identity tables are enriched, gap-filled, turned into
a numeric feature table, scored by a logistic-regression model and
published behind an output contract. Every step is a function from
DataFrames to DataFrames; callers own the Spark session.
"""

__version__ = "0.1.0"
