"""Preparing text for language-model training: quality, duplicates, leaks, secrets, licences, tokens.

Every module holds one operator on a table of documents. ``tradecast.llm.jobs``
applies them to a stored ``documents`` table.
"""
