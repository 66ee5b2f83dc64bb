"""finlens: Spark-native analytics for financial and business tables.

The library is a set of DataFrame-in, DataFrame-out operators grouped by
domain:

* ``finlens.sources``   reading raw tables, caching and writing results
* ``finlens.functions`` column expressions (parsing, rounding, text, statistics)
* ``finlens.operators`` reusable operators (cleaning, profiling, indicators,
  ranking metrics, text scoring, event alignment, correlation tests, models)
* ``finlens.plans``     the analyses themselves, one module per domain
  (cafe sales, layoffs, markets, credit risk, policy statements), each
  exposing jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``finlens.streaming`` incremental versions of the intake jobs built on
  Structured Streaming
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship the library's functions to Python workers by value, so grouped
    # Arrow passes work even when workers cannot import this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
