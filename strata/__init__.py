"""strata: a Spark-native CRM/ERP warehouse.

Raw CSV extracts from a CRM and an ERP system are carried through three
layers:

* bronze - the extracts as delivered, registered as raw text tables;
* silver - cleansed, typed Parquet tables, one per extract;
* gold   - a star schema (customer and product dimensions, a sales fact)
  and the reports built on it.

Every step is a plain DataFrame function built from Spark's own expressions,
so the same code runs on a laptop and on a cluster.  Sub-packages:

``functions``  Column -> Column scalars (parsing, decoding, repairs)
``operators``  DataFrame -> DataFrame building blocks (latest version,
               validity intervals, dense keys, lookups, checks, profiles)
``sources``    raw extracts, landing folders, CSV parsing, catalog, sinks
``plans``      the silver, gold, report, quality and loader jobs
``streaming``  incremental ingestion with Structured Streaming
"""

from datetime import date

#: Load date used by the jobs when none is given: the date the delivered
#: extracts were cut.  Pass ``as_of`` explicitly for a live load.
DEFAULT_AS_OF = date(2025, 1, 1)

__all__ = ["DEFAULT_AS_OF"]
