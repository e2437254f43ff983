"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, null text is
treated as empty, empty input produces an empty result, other columns pass through unchanged, and
output columns overwrite input columns of the same name.
"""
