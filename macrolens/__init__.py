"""macrolens: macroeconomic and market time series on Spark.

The package turns landed API responses, landed files, trade records and
release vintages into clean series, data-quality reports and sector
resilience metrics. Every public job is a ``DataFrame -> DataFrame``
function that processes all series, files or tickers at once, so the work
is partitioned by Spark rather than looped over on the driver.

Subpackages:

* ``functions``  - column expressions (date, number and text parsing).
* ``sources``    - scans of landed payloads, files and workbooks.
* ``operators``  - cleaning, selection, quality, time series, trades,
  regional output, releases, resilience and models.
* ``plans``      - end-to-end jobs that read the input tables from a folder,
  write their outputs and return a result table.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package installed; ship the few Arrow
# and pandas helpers by value with each task instead of by import.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
