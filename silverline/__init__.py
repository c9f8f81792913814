"""silverline: a Spark-native data-quality and sales-reporting engine.

Raw sales (CSV), user events (JSON Lines), application logs (text) and a
clients table are landed in a Bronze zone, judged row by row against named
rules, split into typed Silver tables and a quarantine that records why each
rejected row failed, and summarised into Gold tables and reports.  Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  - Column-level helpers: strict parsing of numbers, times and
  JSON fields, guarded ratios and rounding.
* ``operators``  - Dataset-agnostic DataFrame operators: rule evaluation and
  routing, top-k, sessions, profiles, sketches, deduplication, upserts.
* ``sources``    - Zones (Bronze/Silver/Quarantine/Gold), landed inputs, file
  formats and JDBC.
* ``plans``      - The shop's jobs and reports built from the above.
* ``streaming``  - Structured Streaming versions of the validation and
  reporting jobs.
"""

__version__ = "0.1.0"
