"""tierhouse: a layered (Bronze, Silver, Gold) retail warehouse built on Spark.

Raw CRM and ERP extracts are typed into Bronze, cleansed and deduplicated into
Silver, and modelled as a Gold star schema (customer and product dimensions and a
sales fact).  Every step is a DataFrame transformation built from Spark's native
expressions, so Catalyst can prune, push down and plan the work, and the same
code runs on a laptop or on a cluster.
"""

from datetime import datetime

#: Default load time for Silver and Gold builds.  A fixed value keeps reruns
#: reproducible; pass the real run time as ``as_of`` in production jobs.
DEFAULT_AS_OF = datetime(2026, 1, 1)

#: Number of trailing customer-number characters the sales fact matches on.
DEFAULT_SUFFIX_WIDTH = 5

__all__ = ["DEFAULT_AS_OF", "DEFAULT_SUFFIX_WIDTH"]
