"""candela: Spark-native analytics for daily price bars.

Operators are pure DataFrame-to-DataFrame functions built from Spark's
built-in expressions; jobs in :mod:`candela.plans` and
:mod:`candela.streaming` chain them, read landed tables and write layers.
Importing the package starts no session and touches no file.
"""

__version__ = "0.1.0"
