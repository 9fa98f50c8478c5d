"""Preparing text, embeddings, pages and conversations for training language models.

Every operator takes DataFrames and returns DataFrames.  Work inside tasks is batched
numpy over bounded pieces of the input; anything that must meet other rows meets them
through Spark's shuffles.  ``queries`` applies each operator to its table.
"""
