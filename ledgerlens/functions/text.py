"""Name normalisation and display helpers, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII blanks and separators,
# NEL, no-break space and the Unicode space characters.
BLANK_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Removes leading and trailing white space, Unicode blanks included."""
    return F.btrim(_col(c), F.lit(BLANK_CHARS))


def clean_name(c: Column | str) -> Column:
    """Join key of a state or district name.

    Lower-cases, strips blanks, spells '&' as 'and', turns '-' and '_' into
    spaces and strips again. Inner spaces are kept, so the result is stable:
    cleaning a cleaned name changes nothing. Null stays null.
    """
    lowered = strip_blanks(F.lower(_col(c)))
    spelled = F.translate(F.replace(lowered, F.lit("&"), F.lit("and")), "-_", "  ")
    return strip_blanks(spelled)


def region_name(c: Column | str) -> Column:
    """Key of a boundary name: stripped, lower-cased, '&' spelled 'and'."""
    return F.replace(F.lower(strip_blanks(_col(c))), F.lit("&"), F.lit("and"))


def title_case(c: Column | str) -> Column:
    """Upper-cases a letter at the start or after a non-letter, lowers the rest.

    'north-east o'neil' becomes 'North-East O'Neil'. Spark's initcap only
    starts words after spaces, so the text is split into runs of letters and
    non-letters and each run is capitalised on its own.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cap = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cap, ""))


def first_present(props: Column | str, keys: list[str]) -> Column:
    """First non-empty value among the map's keys, else ''."""
    m = _col(props)
    vals = [F.nullif(F.try_element_at(m, F.lit(k)), F.lit("")) for k in keys]
    return F.coalesce(*vals, F.lit(""))
