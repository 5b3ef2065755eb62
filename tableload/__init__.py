"""tableload: typed loading of raw trip files into tables, on Spark.

Subpackages:

* ``functions``  - column expressions: missing-value tokens, checked casts,
  declared trip schemas;
* ``sources``    - file listing, CSV header reading, CSV scans by header name;
* ``operators``  - DataFrame-to-DataFrame steps: typing, row index, type
  inference, profiles, deduplication, zone lookup cleaning;
* ``sinks``      - catalog/JDBC table targets and Parquet exports;
* ``plans``      - end-to-end jobs (loads, exports, replays) and trip reports;
* ``streaming``  - incremental loads and catalogs on Structured Streaming.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (mapInPandas bodies, stream batch handlers)
# travel to the Python workers by value, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
