"""funnelscope: customer and campaign measurement on Apache Spark.

Every capability is a function from DataFrames to DataFrames built on Spark SQL
and ``pyspark.ml``: A/B test read-outs and sample sizing, multi-touch
attribution with average and marginal acquisition cost, spend-tier economics,
basket and subscriber segmentation, churn modelling with retention-offer
pricing, and table profiling.

Sub-packages:

* ``sources``   -- explicit schemas, table readers, writers, spend-text parsing
* ``functions`` -- column expressions (normal tail, keyed uniforms, cleaning)
* ``operators`` -- reusable relational building blocks (reshape, windows, moments, clustering)
* ``plans``     -- the analyses and whole jobs, each as DataFrame functions
* ``streaming`` -- Structured Streaming jobs for exposures and ticket lines
"""

__version__ = "0.1.0"
