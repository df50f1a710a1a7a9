"""Spark SQL expression builders.

The builders take and return SQL strings. A projection of a hundred generated columns then needs only a few JVM calls,
whereas the equivalent ``Column`` tree would need thousands. Column names must be valid unquoted identifiers.
"""
