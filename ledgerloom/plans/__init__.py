"""End-to-end jobs and named queries over a folder of input tables.

Every named query is a function ``(spark, data_dir) -> DataFrame`` that reads the input
tables it needs from ``data_dir`` and composes the operators of ``ledgerloom.operators``.
Jobs that store data write under the session's work folder (see ``workspace``).
"""
