"""Column expressions shared by all jobs. None of them raises on malformed data.

Functions ending in ``_sql`` return SQL strings. Wide feeds need dozens of expressions per
micro-batch, and a SQL string takes one JVM call where a Column expression tree takes hundreds.
"""
