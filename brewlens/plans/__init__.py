"""The jobs: each a function of ``(spark, root)`` over the tables below ``root``."""
