"""Jobs: each reads landed tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with defaults, so
it can be scheduled as is; jobs that write layers take output paths and, when
none is given, write under a fresh folder of the session's checkpoint root.
"""
