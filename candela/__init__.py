"""candela: daily price-bar analytics on Spark.

Turns provider payloads, landed bar files and bar-topic records into per-symbol daily series,
adds moving-average, Bollinger, RSI, volume-spike and opening-gap indicators with window
functions, stores the result as Parquet and answers summary, history and signal reports, in
batch or as a Structured Streaming job.
"""
