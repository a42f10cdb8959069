"""Preparation of text, chat and embedding tables for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the stored tables. Nothing else in the library
imports this package.
"""
