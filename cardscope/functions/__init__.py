"""Column expressions shared by the models and analyses.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""
