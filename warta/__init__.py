"""Spark-native news analytics and retrieval.

Operators take and return DataFrames: ingestion of landed article records and
feed payloads, entity mention trends, passage embedding with a caller-supplied
encoder, exact and approximate cosine search, and answering whole tables of
questions by intent routing and context assembly.
"""
