"""lodestone: market-data and portfolio analytics as Spark DataFrame jobs.

Raw landed inputs (vendor price bars, broker contract replies, broker bar
histories, holdings, index-constituent pages, factor-file archives, ticker
lists and dashboard analysis requests) are validated, keyed and deduplicated
into stored tables, and then analysed: period and cumulative returns,
portfolio-versus-benchmark curves, factor regressions, mean-variance
candidate scoring, scenario paths and holdings weights.  Every job is a plain
function from DataFrames to DataFrames, so Spark plans and runs all of it.
"""

__all__ = ["session"]

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, grouped fits,
# archive and page parsers) are shipped inside the task closures by value, so
# executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(__import__(__name__))
