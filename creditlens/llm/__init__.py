"""Preparing text for training language models: cleaning, scoring, mixing and encoding documents.

Every module holds one operator with its own general interface, and a job that
takes ``(spark, data_dir)`` and applies it to the whole ``documents`` table
(``doc_id bigint, text string, lang string, source string, n_chars bigint``).

Conventions shared by all of them: a null text counts as an empty text; a word
is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; extra columns of the input are ignored unless an
operator returns its input's columns.
"""
