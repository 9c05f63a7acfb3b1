"""Prebuilt analytics pipelines, one package per domain.

Each package has the same modules:

* `views`: pure DataFrame transformations, independent of storage paths and the system clock;
* `jobs`: streaming jobs that maintain those views as materialized tables;
* `queries`: functions that take a session and an input folder and run a view or a job once;
* `sql`: equivalent DuckDB SQL, which the tests use as a reference for the queries.
"""

from datetime import UTC, datetime

# Reference time for time-dependent queries when the caller does not pass `as_of`.
DEFAULT_AS_OF = datetime(2024, 3, 12, 10, tzinfo=UTC)
