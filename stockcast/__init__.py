"""stockcast: inventory rotation and weekly demand forecasting on Spark.

Every public function is a lazy ``DataFrame -> DataFrame`` step (or a
``Column`` expression) that Spark plans and distributes; nothing is pulled
to the Spark driver. ``stockcast.plans`` composes them into runnable jobs.
"""

__version__ = "0.1.0"
