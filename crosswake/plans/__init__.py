"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each topic package also contains ``.sql`` files that define the same results in plain, unoptimised SQL.
"""
