"""Column expressions, all evaluated inside the JVM.

Each function takes SQL expression strings, usually column names, and returns a ``Column``. A wide
feed needs hundreds of these expressions, and passing each to Spark as a single string keeps planning fast.
"""
