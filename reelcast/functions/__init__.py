"""Column expressions for strings, dates, arrays and flags. All are null-safe and run inside the JVM.

Helpers that span many columns or values build SQL strings. A SQL expression needs one Py4J call,
whereas each Column operation needs about a dozen.
"""
