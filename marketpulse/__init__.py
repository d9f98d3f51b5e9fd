"""marketpulse: daily market analytics on Spark.

Landed price bars and a market-wide sentiment feed become three refreshed
tables (price_data, sentiment_index, combined_metrics); audit rules check
them, and reporting operators answer portfolio questions over any number of
symbols. Every operator is a DataFrame -> DataFrame function built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
work and nothing is collected to the driver.
"""

__version__ = "0.1.0"
