"""tidemark: change-data-capture analytics on Spark.

Change envelopes are landed, loaded with an audit trail, reduced to typed
current state, kept as type 2 history, merged into a transaction fact and
summarized in marts, with declared data-quality checks.  ``tidemark.jobs``
holds the runnable jobs; the other packages hold the DataFrame building blocks.
"""
