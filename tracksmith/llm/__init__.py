"""Text operators for building language-model training corpora.

Each module holds one operator on DataFrames of documents or pages, and a thin
job ``(spark, data_dir)`` that applies it to a whole table.
"""
