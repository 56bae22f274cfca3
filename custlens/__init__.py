"""Customer segmentation and lifetime-value analytics on Spark.

The package turns a CRM snapshot of per-customer order and spend totals into
RFM scores and segments, campaign audiences, outlier-capped model inputs,
BG/NBD and Gamma-Gamma fits and discounted customer lifetime value tiers.
Every operator takes and returns Spark DataFrames; per-customer work stays on
the executors and only small aggregates (counts, cut points, model sums)
reach the driver.
"""

__version__ = "0.1.0"
