"""Scalar functions built from Spark SQL expressions. All run in the JVM, with or without ANSI mode."""
