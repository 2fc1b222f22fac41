"""Preparing text corpora for language-model training: search by vectors and by words, tokens, licences,
chats, languages, packing, web pages, quality, source mixing, near-duplicates and whitening.

Every operator is a function from DataFrames to a DataFrame.  Operators read the columns they name
and ignore the rest, so further columns, whatever their names, never get in the way.
"""
