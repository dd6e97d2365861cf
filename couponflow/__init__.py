"""couponflow: coupon-redemption analytics on Spark DataFrames.

The library loads and cleans coupon and purchase logs, profiles them, cuts them
into time folds, builds customer, merchant and coupon features, trains and
evaluates boosted-tree models that predict whether a coupon is used within a
set number of days, and clusters numeric point sets.  Every operator takes and
returns DataFrames so that one code path runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
