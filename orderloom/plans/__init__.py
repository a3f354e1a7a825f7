"""The pipeline that loads a feed into the nine tables.

Suggested reading order: ``mapping`` maps feed columns to each table, ``screening`` validates the rows,
``loading`` and ``layout`` define how they are merged, and ``replication`` runs these steps per table. ``file_runs``
adds file tracking for folders. ``previews``, ``reports`` and ``drills`` show what a load would do or has done.
"""
