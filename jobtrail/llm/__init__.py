"""Preparing text corpora for language models, as Spark jobs.

Deduplicate lines and documents, identify languages, score text, find benchmark
passages, render web pages, count tokens, format chats, search vectors and pack
documents into training sequences. Every operator takes and returns DataFrames;
``jobtrail.llm.jobs`` runs each one over a folder of tables.
"""
