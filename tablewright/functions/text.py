"""Text expressions for search: tokens, case mapping, ASCII folding, prefixes."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _fold_table() -> tuple[str, str]:
    """Characters of the Latin-1 Supplement and Latin Extended-A/B blocks (U+00C0-U+024F)
    whose canonical decomposition is one ASCII letter plus marks, mapped to that
    letter; plus letters with a stroke or no dot, which do not decompose."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    # Letters without a decomposition, written with their plain ASCII letter.
    extra = {"ı": "i", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ħ": "h", "Ħ": "H"}
    for k, v in extra.items():
        if k not in src:
            src.append(k)
            dst.append(v)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def search_lower(col: Column) -> Column:
    """Lower-case, mapping 'İ' and 'I' to 'i' first (so no combining dot appears)."""
    return F.lower(F.translate(col, "İI", "ii"))


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens of a text column, in order, repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(search_lower(c), F.lit(TOKEN_PATTERN), F.lit(0))


def fold_ascii(col: Column) -> Column:
    """Remove diacritics letter by letter (ç->c, ş->s, ğ->g, ı->i, ö->o, ü->u, é->e, ...)."""
    return F.translate(col, FOLD_FROM, FOLD_TO)


def edge_ngrams(col: Column | str, min_gram: int = 2, max_gram: int = 10) -> Column:
    """Distinct folded prefixes of length ``min_gram``..``max_gram`` of every token
    at least ``min_gram`` long."""
    toks = F.filter(tokens(col), lambda t: F.length(t) >= min_gram)
    prefixes = F.transform(toks, lambda t: F.transform(
        F.sequence(F.lit(min_gram), F.least(F.length(t), F.lit(max_gram))),
        lambda n: F.substring(t, 1, n)))
    return F.array_distinct(F.transform(F.flatten(prefixes), fold_ascii))
