"""linkgraph: redirect-aware link-graph analytics on Apache Spark.

From a wiki's dump tables (pages, links, link targets, redirects) and its
link change log, the library builds page-to-page edges, finds the pages that
link to each other, labels the connected components of those pairs, and
reports on links, redirects, components and input quality.  Every operator is
a function from DataFrames to DataFrames; jobs in :mod:`linkgraph.plans` read
and write tables under locations given as arguments.
"""

__version__ = "0.1.0"
