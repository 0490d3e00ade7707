"""panelspark: Spark jobs that turn company-finance exports into research panels.

The package is organised by role:

* ``functions``  - ``Column -> Column`` cleaning and parsing helpers (text, numbers, dates, ISINs).
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks (headers, ranking, chunks,
  latest-per-key, connected components, checks).
* ``sources``    - table readers, workbook decoding, CSV staging.
* ``sinks``      - workbook and Stata writers that run on executors.
* ``plans``      - the end-to-end jobs: filings, year-sheet panels, financial panels, the ISIN
  universe and holdings snapshots.
* ``streaming``  - Structured Streaming ingest and monitoring jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
