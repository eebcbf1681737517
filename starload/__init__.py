"""starload: build and refresh a roaming-settlement star schema on Spark.

The package turns a mobile carrier's raw roaming tables (partner carriers,
tariffs, exchange rates, three usage feeds and the TAP shipment log) into a
star schema with a calendar, three dimensions and two fact tables, keeps
type-2 history on refresh, and answers the reports built on that star.

Layout:

* ``functions``  column expressions (text cleaning, recoding, date keys)
* ``sources``    declared source schemas, readers and table writers
* ``operators``  reusable DataFrame operators (surrogate keys, temporal
  lookups, type-2 merge, quarantine, de-duplication)
* ``plans``      the load jobs and reports, composed from the operators
* ``streaming``  Structured Streaming loads of the same facts
"""

from starload.config import DAWN, OPEN, OPEN_TS, DAWN_TS

__all__ = ["DAWN", "OPEN", "OPEN_TS", "DAWN_TS"]
