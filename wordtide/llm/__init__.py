"""Preparing text for language-model training: deduplication, quality,
secrets, tokens, packing and chat formatting, each as Spark jobs.

Every operator takes a DataFrame of documents and returns a DataFrame keyed by
`doc_id`. Only the columns an operator names are read, so further columns may
have any name. `queries` applies the operators to a folder of tables.
"""
