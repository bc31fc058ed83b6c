"""offerlens: offer-conversion analytics on Spark.

From an offer catalogue, customer profiles and an account event log, offerlens
cleans and profiles the data, attributes purchases to offers, labels
conversions, builds per-customer history features, splits and samples by
customer, selects features, trains tree models and reports AUC, thresholds and
decile gains. Every step is a DataFrame function or an MLlib stage that runs on
the executors; only model-sized results reach the Spark driver.
"""

__version__ = "0.1.0"
