"""Table operators: ``DataFrame -> DataFrame`` functions that compose with ``DataFrame.transform``.

Operators never write data. Those that group rows by game first run a small count job to detect oversized games.
"""
