"""civiclake: Spark jobs that turn a state open-data portal's files into reporting tables.

The package lands changed portal resources, loads notification CSV files into a bronze
table, cleans them and resolves each city spelling to the official population table by an
approximate name join (silver), recodes them into reporting categories (gold), and builds
indicators, data-quality reports and a municipality coordinates table on top.

Layout:
    functions/  Column -> Column expressions (parsing, normalizing, recoding, JSON fields).
    operators/  DataFrame -> DataFrame building blocks (cleaning, dedup, fuzzy join, graphs).
    sources/    Readers and writers (Parquet tables, CSV export, landed CSV parsing, HTTP).
    plans/      The jobs themselves, one function per report or layer.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
