"""orchard: Spark jobs for social-graph, review, rating, covariate-shift and post-stream analytics.

The package is organised by role:

* ``orchard.sources``   - declared table schemas, text readers and writers.
* ``orchard.functions`` - column expressions shared by the operators.
* ``orchard.operators`` - DataFrame-to-DataFrame operators, one module per domain.
* ``orchard.streaming`` - Structured Streaming jobs over the post feed.
* ``orchard.plans``     - runnable jobs: read tables from a folder, run operators, write results.
"""

__version__ = "0.1.0"
