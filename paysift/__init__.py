"""paysift: payment-fraud analytics on Spark DataFrames.

The library turns raw instant-payment records into cleaned, feature-rich tables,
flags suspicious payments with several detectors, answers reporting queries,
runs statistical tests and a difference-in-differences policy study, searches
for similar known frauds, and scores incoming requests in batch or as a stream.

Every operator is a function from DataFrames to DataFrames; nothing collects
transaction rows to the driver.  Only model-sized results (a forest, a scaler,
a 9x9 matrix, a histogram of bucket counts) ever leave the executors.
"""

__version__ = "0.1.0"
