"""The catalog analyses, one module per subject.

``cleaning`` (typed tables), ``genres`` (report A), ``directors`` (report B),
``series`` (report C), ``localization`` (report D), ``quality``, ``feed``,
``network``, ``model``, ``refresh`` and ``catalog_io`` (ingest, export and
report delivery). ``sql/`` holds reference SQL statements used by the tests.
"""
