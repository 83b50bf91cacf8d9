"""Text folding and zone-name cleaning as native Spark expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges whose compatibility decomposition can reduce to ASCII:
# Latin-1 Supplement, Latin Extended A/B, IPA/spacing, Latin Extended
# Additional, general punctuation and the full-width ASCII forms.
_FOLD_RANGES = [(0x00A0, 0x02FF), (0x1E00, 0x1EFF), (0x2000, 0x206F), (0xFF01, 0xFF5E)]


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Derive the accent-folding tables from ``unicodedata``.

    Returns the ``translate`` source and target strings for characters that
    fold to one ASCII character (or none), and the pairs for characters that
    fold to several ASCII characters.
    """
    single_src, single_dst, multi = [], [], []
    deleted = []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
            if folded == ch:
                continue
            if len(folded) == 1:
                single_src.append(ch)
                single_dst.append(folded)
            elif len(folded) == 0:
                deleted.append(ch)
            else:
                multi.append((ch, folded))
    # translate() deletes source characters that have no target position, so
    # the deleted ones go last.
    return "".join(single_src + deleted), "".join(single_dst), tuple(multi)


def strip_accents(col: Column | str) -> Column:
    """NFKD-decompose and drop what is not ASCII (``é`` -> ``e``)."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst, multi = _fold_tables()
    for ch, rep in multi:
        c = F.replace(c, F.lit(ch), F.lit(rep))
    c = F.translate(c, src, dst)
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Turn every run of white space into a single space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\s+", " ")


def title_case(col: Column | str) -> Column:
    """Title case: a letter that follows a non-letter (or starts the text) is
    upper-cased, every other letter lower-cased (``nord-kivu`` -> ``Nord-Kivu``).

    ``initcap`` only splits on spaces, so the text is split before every letter
    that follows a non-letter and each piece is capitalised.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<=\P{L})(?=\p{L})")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def clean_zone(col: Column | str) -> Column:
    """Clean a zone name as typed in a report.

    A leading ``Zone de santé`` (any case) goes, accents are folded, the text
    is trimmed and title-cased. ``NA`` and blank give null. Applying it twice
    gives the same result as applying it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    no_prefix = F.regexp_replace(c, r"^\s*(?iu:zone\s+de\s+sant[eé])(\s+|$)", "")
    folded = strip_ws(strip_accents(no_prefix))
    titled = title_case(folded)
    return F.when((folded == "") | (F.upper(folded) == "NA"), F.lit(None).cast("string")).otherwise(titled)
