"""tierscope: quantity-break price analytics for distributor offer feeds, on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from native
Spark expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
