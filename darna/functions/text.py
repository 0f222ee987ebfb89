"""Text expressions: price, surface and city parsing, title case, counts, keywords.

They are built-in Spark expressions (regular expressions, string functions
and ``try_cast``), so they run inside whole-stage code generation.  Only
``plain_text`` is a plain function, as Spark can't take accents off letters.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict prices below this are rents or placeholders, not sale prices.
STRICT_PRICE_FLOOR = 10_000

# Property-type keywords in precedence order, with the type each one means.
TYPE_KEYWORDS = [
    ("appartement", "Appartement"),
    ("villa", "Villa"),
    ("maison", "Maison"),
    ("riad", "Riad"),
    ("duplex", "Duplex"),
    ("studio", "Studio"),
    ("bureau", "Bureau"),
    ("local", "Local Commercial"),
]

# Amenity flags and the keywords that set them.
AMENITY_KEYWORDS = {
    "parking": ["parking", "garage"],
    "ascenseur": ["ascenseur"],
    "balcon": ["balcon", "terrasse"],
    "piscine": ["piscine"],
    "jardin": ["jardin"],
}


def parse_price_strict(c: Column) -> Column:
    """Strict price: drop all Unicode white space, 'DH', 'MAD' and commas; digits and dots only; >= 10,000."""
    t = F.regexp_replace(c, r"(?U)\s", "")
    t = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "DH", ""), "MAD", ""), ",", "")
    v = F.when(t.rlike(r"^[0-9.]+$"), t.try_cast("double"))
    return F.when(v >= STRICT_PRICE_FLOOR, v)


def parse_price_plain(c: Column) -> Column:
    """Plain price: drop ' ', U+00A0, 'DH' and ','; digits with at most one dot; no floor."""
    t = F.regexp_replace(c, "[  ]", "")
    t = F.regexp_replace(F.regexp_replace(t, "DH", ""), ",", "")
    return F.when(t.rlike(r"^[0-9]*\.?[0-9]*$") & t.rlike("[0-9]"), t.try_cast("double"))


def parse_surface(c: Column) -> Column:
    """Surface: drop 'm²' and ASCII spaces, trim; digits and dots only; truncated to an integer."""
    t = F.trim(F.regexp_replace(F.regexp_replace(c, "m²", ""), " ", ""))
    v = F.when(t.rlike(r"^[0-9.]+$"), t.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v), F.floor(v).cast("double"))


def city_after_comma(c: Column) -> Column:
    """Last comma-separated part, trimmed, with every 'Grand ' removed, trimmed again."""
    last = F.trim(F.substring_index(c, ",", -1))
    return F.trim(F.regexp_replace(last, "Grand ", ""))


def city_after_preposition(c: Column) -> Column:
    """Text after the last ' à ' when present, else after the last comma; trimmed."""
    return F.when(c.contains(" à "), F.trim(F.substring_index(c, " à ", -1))) \
            .otherwise(F.trim(F.substring_index(c, ",", -1)))


def listing_id(url: Column, source: Column) -> Column:
    """Last URL path segment, cut at the first '.' (Avito) or '-' (Mubawab), 50 characters at most."""
    last = F.substring_index(url, "/", -1)
    cut = F.when(source == "Avito", F.substring_index(last, ".", 1)) \
           .when(source == "Mubawab", F.substring_index(last, "-", 1))
    return F.substring(cut, 1, 50)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def title_case(c: Column) -> Column:
    """Title case: a letter is upper case after a non-letter or at the start, lower case otherwise.

    The text is split after every non-letter, so each piece starts where a
    capital belongs; pieces are re-cased and joined back.
    """
    pieces = F.split(c, r"(?<=\P{L})")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def first_int(c: Column) -> Column:
    """First run of ASCII digits read as an integer; NULL without a digit."""
    digits = F.regexp_extract(c, "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def keyword_type(text: Column) -> Column:
    """First type keyword found as a substring of the lower-cased text, else Appartement."""
    low = F.lower(text)
    expr = F.lit("Appartement")
    for kw, label in reversed(TYPE_KEYWORDS):
        expr = F.when(low.contains(kw), F.lit(label)).otherwise(expr)
    return expr


def amenity_flag(text: Column, flag: str) -> Column:
    """1 when the lower-cased text holds one of the flag's keywords, else 0."""
    low = F.lower(text)
    hit = None
    for kw in AMENITY_KEYWORDS[flag]:
        hit = low.contains(kw) if hit is None else (hit | low.contains(kw))
    return F.coalesce(hit, F.lit(False)).cast("int")


def plain_text(text: str) -> str:
    """A text without accents or case, and with one blank for each run of blanks and hyphens."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return re.sub(r"[\s\-‐‑]+", " ", letters).strip()
