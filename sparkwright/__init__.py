"""sparkwright: PySpark jobs that turn sales extracts, document collections,
point files, landed web pages and API payloads, and labelled specimens into
warehouse tables, reports, cleaned tables, models and scored streams.

Layers: ``functions`` (column helpers), ``sources`` (readers, parsers,
generators), ``operators`` (reusable DataFrame operators), ``plans`` (the
workloads built from them), ``streaming`` (scoring streams) and ``jobs``
(runnable jobs taking a session and the folder of input tables).
"""

__version__ = "0.1.0"
