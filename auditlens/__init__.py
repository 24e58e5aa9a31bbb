"""auditlens: Spark-native investigation of cloud audit-log archives.

The package turns an archive of gzipped JSON audit logs into a flat event
frame and answers security, operations, incident-response and threat-hunting
questions over it, together with the ingest, reconciliation and profiling jobs
that keep the archive trustworthy.  Every operator is a function from
DataFrames to a DataFrame; nothing collects data to the driver.

Layout:

* ``auditlens.sources``   - reading log files, decoding envelopes, the event frame
* ``auditlens.functions`` - column-level helpers (times, identities, text, digests)
* ``auditlens.operators`` - investigations, analyses, integrity and profiling
* ``auditlens.plans``     - runnable jobs over a folder of tables, ingest and reports
* ``auditlens.streaming`` - Structured Streaming variants of ingest and alerts
"""

__version__ = "0.1.0"
