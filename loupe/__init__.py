"""loupe: review, corpus, trip, business, feed and clustering analytics on Spark.

Every job is a function from DataFrames to a DataFrame, planned by Catalyst and
run by Spark. Column expressions live in ``loupe.functions``, readers and
writers in ``loupe.sources``, reusable table operators in ``loupe.operators``,
end-to-end jobs in ``loupe.plans`` and streaming jobs in ``loupe.streaming``.
"""

__version__ = "0.1.0"
