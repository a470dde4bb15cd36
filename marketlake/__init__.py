"""marketlake: a Spark-native warehouse for a marketplace's order exports.

Deliveries of raw order, item, payment, review, customer, seller, product and
category files are checked for completeness, conformed into typed Parquet
(bronze), published as staging tables, and modelled into a star schema whose
facts answer revenue, delivery-time, lateness, freight, review and payment-mix
questions.  Every step is a DataFrame job; see README.md for the map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
