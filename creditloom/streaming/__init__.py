"""Tables that are updated incrementally as new data arrives.

Data can arrive months late and must never be dropped, so no watermark is used. Plain aggregations are held in Spark's
state store, and each micro-batch writes only the keys that changed. The other streams look up the history of a batch's
keys in a table sorted by those keys, so only the pages containing them are read.
"""
