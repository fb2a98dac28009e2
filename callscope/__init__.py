"""callscope: Spark jobs for service-call logs written by an API proxy.

The proxy logs one record per processing step of a call. This package turns
those step records (flat, as wide-column cells, as cell text or as typed
records) into call summaries, delivers them incrementally or as a stream, and
profiles the logs, the cell store and the loader's own ledger and run log.

Everything is a plain ``DataFrame -> DataFrame`` function built from native
Spark expressions; jobs that write (bulk load, incremental load, backfill,
JDBC export, streams) live in ``callscope.plans`` and ``callscope.streaming``.
"""

__version__ = "0.1.0"
