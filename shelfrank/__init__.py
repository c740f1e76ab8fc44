"""shelfrank: ranked title lists for a library consortium, computed with Spark.

The package refreshes "buckets" (title lists) of three families:

* new arrivals: the newest titles among the newest catalogued copies,
* recently returned: titles among the latest check-ins,
* most borrowed: titles ranked by loans in a trailing window,

for the whole consortium, a library system or a single branch.  Every list is
a DataFrame transformation over the catalogue, holdings and loan tables, so a
whole night's refresh is one Spark job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
