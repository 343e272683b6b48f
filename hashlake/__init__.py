"""hashlake: proof-of-work network and market analytics on Apache Spark.

The library loads minute BTC/USD bars, network hashrate payloads, miners' annual
statements and FX rates, keeps insert-only histories of them, resamples prices
into daily bars and joins price, block reward and hashrate into a daily
hashprice mart.  Every transformation is a DataFrame function built from
built-in Spark expressions, so Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
