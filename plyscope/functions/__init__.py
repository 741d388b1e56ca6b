"""Column expressions: ``Column -> Column`` functions to use in ``select``, ``where`` and ``groupBy``."""
