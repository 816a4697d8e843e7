"""Wiring of operators into runnable reports and jobs.

``pipeline`` loads the raw feeds and builds the cleaned views, ``reports`` returns one report
per call from a feed folder, ``jobs`` writes stored tables and runs the data tests,
``incremental`` keeps stored tables current from new loads, and ``cli`` is the command line.
"""
