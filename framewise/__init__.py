"""framewise: object-detection data jobs on Spark.

Turns detector output and raw detection feeds into typed detection tables,
cleans and deduplicates them, loads them incrementally into staging and final
tables, and answers questions by class, source and time window.  Everything is
expressed with the DataFrame, SQL and Structured Streaming APIs; pandas and
NumPy appear only inside Arrow-batched tasks that handle pixels.
"""

__version__ = "0.1.0"
