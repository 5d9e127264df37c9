"""Player-name repair, as award labels are repaired before matching.

Two rules, in order: a name whose first word is a known nickname becomes the
canonical name of that alias; every other name has its accented Latin letters
folded to ASCII. Both run as JVM-side expressions (a broadcast lookup of the
small alias table and one ``translate``), so name repair never leaves the
executors' code-generated stages.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode blocks that hold precomposed Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]

# Latin letters without a canonical decomposition and their ASCII spellings.
LETTER_SPELLINGS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ð": "d",
}


def _decomposable_letters() -> tuple[str, str]:
    """Letters whose canonical decomposition is an ASCII letter, or one of
    ``LETTER_SPELLINGS``, followed only by combining marks, paired with that base
    letter or its one-letter spelling (built from the Unicode database, so the
    table is exact for the installed Unicode version)."""
    source, target = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) < 2:
                continue
            base, marks = parts[0], parts[1:]
            if len(LETTER_SPELLINGS.get(base, "")) == 1:
                base = LETTER_SPELLINGS[base]
            if (base.isascii() and base.isalpha() or base in LETTER_SPELLINGS) and all(unicodedata.combining(m) for m in marks):
                source.append(ch)
                target.append(base)
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _decomposable_letters()
_SINGLE = {k: v for k, v in LETTER_SPELLINGS.items() if len(v) == 1}
_MULTI = {k: v for k, v in LETTER_SPELLINGS.items() if len(v) > 1}


def fold_accents(col: Column | str) -> Column:
    """Fold accented Latin letters to their ASCII base letter; keep everything else.

    Combining marks that follow a Latin letter (decomposed input) are dropped
    too, so the result does not depend on the input's normal form.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.regexp_replace(c, r"(\p{IsLatin})\p{Mn}+", "$1")
    out = F.translate(out, _FOLD_FROM + "".join(_SINGLE), _FOLD_TO + "".join(_SINGLE.values()))
    for letter, spelling in _MULTI.items():
        out = F.replace(out, F.lit(letter), F.lit(spelling))
    return out


def first_word(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)


def repair_names(df: DataFrame, name_col: str, aliases: DataFrame,
                 out_col: str = "repaired_name") -> DataFrame:
    """Add ``out_col`` = the repaired form of ``name_col``.

    ``aliases`` is the small reference table of nickname tokens (alias_token,
    canonical_name); it does not grow with the data and is broadcast. Tokens are
    deduplicated so a name can never fan out into several rows.
    """
    lookup = (aliases.where(F.col("alias_token").isNotNull())
              .groupBy("alias_token").agg(F.min("canonical_name").alias("_canonical")))
    token = "_alias_token"
    return (df.withColumn(token, first_word(name_col))
            .join(F.broadcast(lookup), F.col(token) == F.col("alias_token"), "left")
            .withColumn(out_col, F.coalesce(F.col("_canonical"), fold_accents(name_col)))
            .drop(token, "alias_token", "_canonical"))
