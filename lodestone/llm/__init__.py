"""Operations for preparing large text corpora for model training: sharding,
exact and near deduplication, vector search, language identification, URL and
quality rules, source mixing, sequence packing and web archives.

Every operator takes and returns DataFrames; the functions that end in a
``(spark, base_dir)`` signature apply one operator to the landed tables with
production parameters.
"""
