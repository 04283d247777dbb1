"""Operations for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
holds the ready-to-run jobs ``job(spark, root)`` over a folder of named tables.
Nothing outside this subpackage imports it.
"""
