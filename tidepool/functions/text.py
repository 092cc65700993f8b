"""Text expressions: term matching, hashtags, mentions, words, normalisation.

Regular expressions run inside the JVM (java.util.regex), so matching stays in
whole-stage code generation.  Only Unicode NFC normalisation, which Spark has
no built-in for, goes through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Characters that may not touch a search term or start a hashtag/mention.
WORD_CHAR = r"[\p{L}\p{N}_]"
# A hashtag: '#' not after a word character, then a run of letters, marks,
# digits and underscores.
HASHTAG_REGEX = r"(?<![\p{L}\p{N}_])#([\p{L}\p{M}\p{N}_]+)"
# A mention: '@' not after a word character, then ASCII letters, digits, '_'.
MENTION_REGEX = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
MENTION_MAX_LEN = 15
# Links removed before word counting: from the scheme to the next white space.
LINK_REGEX = r"https?://[^\t\n\x0B\f\r\x{85}\p{Z}]*"
# A word: a maximal run of at least three letters/marks not right after '#' or '@'.
WORD_REGEX = r"(?<![#@\p{L}\p{M}])[\p{L}\p{M}]{3,}"
# Unicode white space (the White_Space property).
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"

DEFAULT_TERM = "covid"


def _java_quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def term_regex(term: str) -> str:
    """Java regex matching ``term`` literally as a whole word, ignoring case."""
    return rf"(?iu)(?<!{WORD_CHAR}){_java_quote(term)}(?!{WORD_CHAR})"


def matches_term(text: Column | str, term: str = DEFAULT_TERM) -> Column:
    """True when ``text`` contains ``term`` as a whole word or hashtag (null -> false)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(term_regex(term)), F.lit(False))


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; nulls pass through)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@pandas_udf(T.ArrayType(T.StringType()))
def nfc_lower_all(s: pd.Series) -> pd.Series:
    """NFC + lower-case every string of an array column, keeping distinct values."""
    def norm(arr):
        if arr is None:
            return None
        seen: dict[str, None] = {}
        for v in arr:
            if v is not None:
                seen.setdefault(unicodedata.normalize("NFC", v).lower(), None)
        return list(seen)
    return s.map(norm)


def hashtags(text: Column | str) -> Column:
    """Distinct hashtags of a text: NFC, lower-cased, without '#'."""
    text = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(text, F.lit(HASHTAG_REGEX), 1)
    return nfc_lower_all(raw)


def mentions(text: Column | str) -> Column:
    """Distinct lower-cased handles mentioned in a text (1 to 15 characters)."""
    text = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(text, F.lit(MENTION_REGEX), 1)
    kept = F.filter(raw, lambda h: F.length(h) <= MENTION_MAX_LEN)
    return F.array_distinct(F.transform(kept, lambda h: F.lower(h)))


def normalise_text(text: Column | str) -> Column:
    """NFC, lower-case, white-space runs as one space, trimmed."""
    text = F.col(text) if isinstance(text, str) else text
    squeezed = F.regexp_replace(F.lower(nfc(text)), WHITESPACE_RUN, " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def words(text: Column | str) -> Column:
    """Distinct words of a text after NFC, lower-casing and link removal."""
    text = F.col(text) if isinstance(text, str) else text
    clean = F.regexp_replace(F.lower(nfc(text)), LINK_REGEX, "")
    return F.array_distinct(F.regexp_extract_all(clean, F.lit(WORD_REGEX), 0))
