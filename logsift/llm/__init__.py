"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface and, at its
end, the report that applies it to the tables of a data folder.  All of them
take DataFrames of any size, treat NULL texts as texts without content, and
keep intermediate tables in the shared folder the session names.
"""
