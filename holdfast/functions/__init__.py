"""Scalar expression helpers.

Most return Spark SQL expression strings. Jobs apply the same formula to dozens of columns, and a string
reaches the JVM in one Py4J call, whereas a Column object needs several calls per operator.
"""
