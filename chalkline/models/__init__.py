"""Statistical models that put the ratings in context.

Spark aggregates the data into a fixed number of sufficient statistics per model, and only those
are passed to NumPy. Data that scales with the number of students or schools stays in DataFrames.
"""
