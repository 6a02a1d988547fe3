"""Directory-fed snapshot tables on Spark.

A feed is a directory that receives full republications of a dataset
(price lists, rate tables, rule sets) at irregular times. At every tick
the directory is listed; entries that pass the admission tests become a
new version of the dataset that replaces the previous one, and idle ticks
keep serving the last version. This package decides which entries count,
groups them into versions, serves the version in force at any time and
joins facts to it, as DataFrame jobs that run the same on a laptop and on
a cluster.
"""

from snapfeed.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
