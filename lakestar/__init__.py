"""lakestar: turn landed nested-JSON documents into a validated star schema on Spark.

The package is organised by role:

* ``sources``   - reading landed files, validating and splitting JSON documents, load audits.
* ``functions`` - column expressions over VARIANT documents, calendars, JSON diagnostics.
* ``operators`` - reusable DataFrame operators: flattening, corrections, surrogate keys,
                  constraint checks, dimension merges.
* ``plans``     - the ball-by-ball cricket pipeline and its reports, built from the above.
* ``streaming`` - Structured Streaming versions of the load and of the innings totals.
"""

__version__ = "0.1.0"
