"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Documents are DataFrames with an integer `doc_id` and a `text` column. Throughout the package, null
text is treated as empty, texts are never truncated, and extra columns never affect a result,
regardless of their names. Multi-pass operators run eagerly and materialize intermediate tables in
the session's shared directory, so losing an executor only reruns that executor's tasks.

No other `rainspark` package imports this one.
"""
