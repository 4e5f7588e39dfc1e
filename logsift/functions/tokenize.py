"""Tokenizers: a line of text to an array of words, under six rules.

The rules give different counts for the same corpus, so they stay separate.
Lowercasing is Spark's full Unicode ``lower``; the character classes are
ASCII.  A NULL or empty line gives no tokens.  Line breaks always separate
tokens, so a multi-line text behaves like its lines one after another.

=============  ===============================================================
``whitespace``  lowercase; maximal runs of non-whitespace, punctuation kept
``punct``       lowercase; ``! " # $ % & ' ( ) * + , - . : ; ? ]`` become spaces
``word``        maximal runs of ASCII letters, digits, ``_`` and ``'``; lowercase
``alpha``       lowercase; whitespace tokens with every non ``a-z`` removed
                (a token left empty still counts, as the word ``""``)
``delims``      runs of characters other than space ``"`` ``,`` ``(`` ``)`` ``*``
                CR and LF; case kept unless ``lowercase=True``
``alnum``       delete all but ASCII letters, digits, space, CR, LF; lowercase;
                whitespace tokens (a tab or hyphen joins its neighbours)
=============  ===============================================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("whitespace", "punct", "word", "alpha", "delims", "alnum")

# Characters the punctuation rule turns into spaces: ! through . then : ; ? ]
PUNCT_CLASS = r"[!-.:;?\]]"
NON_SPACE = r"[^ \t\n\x0B\f\r]+"
WORD_RUN = r"[A-Za-z0-9_']+"
DELIMITED_RUN = r'[^ ",()*\r\n]+'


def _runs(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def tokens(text: Column, mode: str, lowercase: bool = True) -> Column:
    """Array of tokens of ``text`` under ``mode`` (see the module table).

    ``lowercase`` only matters for ``delims``; the other rules fix their case
    handling.
    """
    if mode == "whitespace":
        return _runs(F.lower(text), NON_SPACE)
    if mode == "punct":
        return _runs(F.regexp_replace(F.lower(text), PUNCT_CLASS, " "), NON_SPACE)
    if mode == "word":
        return F.transform(_runs(text, WORD_RUN), F.lower)
    if mode == "alpha":
        return F.transform(_runs(F.lower(text), NON_SPACE), lambda t: F.regexp_replace(t, "[^a-z]", ""))
    if mode == "delims":
        return _runs(F.lower(text) if lowercase else text, DELIMITED_RUN)
    if mode == "alnum":
        return _runs(F.lower(F.regexp_replace(text, r"[^A-Za-z0-9 \r\n]", "")), NON_SPACE)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
