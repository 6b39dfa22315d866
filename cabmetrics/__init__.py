"""cabmetrics: taxi trip cleaning, loading and reporting as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers for monthly raw trip files, CSV text exports and lookups.
- ``operators``: ``DataFrame -> DataFrame`` cleaning, reports, rollups, dashboards and checks.
- ``plans``: jobs with side effects: table creation, loads, rollup refresh, runs and views.
- ``streaming``: file-stream ingestion that processes each landed monthly file once.
- ``functions``: column expressions shared by all of the above.
"""

__version__ = "0.1.0"
