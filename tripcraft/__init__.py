"""tripcraft: taxi-trip analytics as Spark DataFrame jobs.

Layers:

* ``tripcraft.functions`` - Column expressions (durations, labels, keys).
* ``tripcraft.sources``   - reading raw tables and CSV feeds, writing results.
* ``tripcraft.operators`` - DataFrame-to-DataFrame models, reports, history,
  data-quality checks and analytics.
* ``tripcraft.plans``     - runnable jobs over a folder of raw tables.
* ``tripcraft.streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
