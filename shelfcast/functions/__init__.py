"""Column expressions. Each takes column names and is made of built-in functions only.

Long formulas are written as SQL text. Building hundreds of terms from `Column` operators takes
several calls into the JVM for each, and a second or more per query.
"""
