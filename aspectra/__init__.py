"""aspectra: aspect-based sentiment analytics for shop reviews on Apache Spark.

The package cleans and encodes review text, trains and evaluates per-aspect
linear classifiers, scores reviews in batch or with Structured Streaming,
keeps a model registry with guarded promotion, and computes report figures
over stored predictions.  Every operator is a function from DataFrames to
DataFrames, so jobs compose and Catalyst plans them end to end.
"""

__version__ = "0.1.0"
