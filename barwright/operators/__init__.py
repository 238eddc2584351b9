"""DataFrame transformations.

Parameter names indicate the expected input: ``bars`` are raw rows that may have duplicate keys,
whereas ``closes``, ``returns`` and ``kpis`` have one row per ticker and date.
"""
