"""Extraction of listing rows from stored pages.

Pages are first turned into element arrays (``darna.functions.html``); each
field below is then a Spark expression over the ``elements`` column, so one
narrow projection reads every field of a page and nothing is shuffled.
Site-specific selectors live in the two profiles, Avito and Mubawab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darna.functions import text as X
from darna.functions.html import at, attr, below, first, index_of, let, select, subtree, with_elements, within_any
from darna.schema import FLAGS


# Avito page profile: classes of the location span, attribute blocks and description.
AVITO = {
    "location": "sc-16573058-17",
    "attr_block": "sc-cd1c365e-1",
    "attr_pair": "sc-cd1c365e-2",
    "description": "sc-9bb253d7-0",
    "price_class": "lnEFFR",
    "panel": "panel-body",
}
# Mubawab page profile.
MUBAWAB = {
    "title": "searchTitle",
    "price": "orangeTit",
    "location": "greyTit",
    "chip": "adDetailFeature",
    "feature": "adMainFeature",
    "feature_label": "adMainFeatureContentLabel",
    "feature_value": "adMainFeatureContentValue",
    "description": "blockProp",
}
DESCRIPTION_MAX = 500


def _text_of(arr: Column) -> Column:
    return first(arr)["text"]


# Avito fields

def avito_title(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "h1"))


def avito_location(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "span", cls=AVITO["location"]))


def avito_price_text(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "p", cls_contains=AVITO["price_class"]))


def avito_description(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "div", cls=AVITO["description"]))


def panel_price_text(elements: Column = None) -> Column:
    """Text of the first span of the first div.panel-body; NULL when the span holds tags."""
    elements = F.col("elements") if elements is None else elements
    def span_text(si):
        nested = F.exists(elements, lambda e: e["parent"] == si)
        return F.when(si.isNotNull() & ~nested, at(elements, si)["text"])

    return let(index_of(select(elements, "div", cls=AVITO["panel"])),
               lambda pi: let(index_of(below(elements, pi, "span")), span_text))


def meta_title(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    meta = first(select(elements, "meta", where=lambda e: attr(e, "property") == "og:title"))
    return attr(meta, "content")


def meta_title_price(title: Column) -> Column:
    """Strict price of the first digit-and-space run followed by 'DH' in the og:title text."""
    m = F.regexp_extract(title, r"(?U)([\d\s]+)\s*DH", 0)
    return F.when(m != "", X.parse_price_strict(m))


def text_node_price(elements: Column = None) -> Column:
    """Strict price of the first short body element text mentioning DH (not DH/)."""
    elements = F.col("elements") if elements is None else elements
    def within(bi):
        def candidate(e):
            own = e["own"]
            norm = F.trim(F.regexp_replace(own, r"[ \t\n\r\f]+", " "))
            return own.contains("DH") & ~own.contains("DH/") & (F.length(norm) < 30)

        parsed = F.transform(F.filter(subtree(elements, bi), candidate),
                             lambda e: F.when(e["text"].rlike("[0-9]"), X.parse_price_strict(e["text"])))
        return first(F.filter(parsed, lambda p: p.isNotNull()))

    return let(index_of(select(elements, "body")), within)


def _jsonld_blocks(elements: Column) -> Column:
    scripts = select(elements, "script", where=lambda e: attr(e, "type") == "application/ld+json")
    parsed = F.transform(scripts, lambda e: F.try_parse_json(e["data"]))
    return F.filter(parsed, lambda v: v.isNotNull())


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return v.isNotNull() & _kind(v).startswith("OBJECT")


def _get(v: Column, path: str) -> Column:
    """Member at ``path`` of an object value; NULL when ``v`` is not an object or lacks it."""
    return F.when(_kind(v).startswith("OBJECT"), F.try_variant_get(v, path, "variant"))


def _items(block: Column) -> Column:
    """Elements of a top-level JSON array, else the value itself."""
    return F.when(_kind(block).startswith("ARRAY"), F.try_variant_get(block, "$", "array<variant>")) \
            .otherwise(F.array(block))


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: not missing, null, 0, '', false, [] or {}."""
    def by_kind(k):
        return (F.when(v.isNull() | (k == "VOID"), F.lit(False))
                .when(k == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
                .when(k == "STRING", F.coalesce(F.try_variant_get(v, "$", "string") != "", F.lit(False)))
                .when(k.startswith("ARRAY"), F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")) > 0,
                                                        F.lit(False)))
                .when(k.startswith("OBJECT"), k != "OBJECT<>")
                .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(False))))
    return let(_kind(v), by_kind)


def _until_bad(items: Column, bad) -> Column:
    """Items before the first bad one (all of them when none is bad)."""
    def cut(arr):
        pos = F.array_position(F.transform(arr, bad), True)
        return F.when(pos == 0, arr).otherwise(F.slice(arr, 1, F.greatest(pos - 1, F.lit(0)).cast("int")))
    return let(items, cut)


def jsonld_price(elements: Column = None) -> Column:
    """First strict price among the JSON-LD items' first truthy offer or plain price."""
    elements = F.col("elements") if elements is None else elements
    def bad(it):
        return let(_get(it, "$.offers"), lambda offers: ~_is_object(it) | (offers.isNotNull() & ~_is_object(offers)))

    def price_of(it):
        def pick(offers):
            c1, c2, c3 = _get(offers, "$.price"), _get(offers, "$.lowPrice"), _get(it, "$.price")
            chosen = F.when(_truthy(c1), c1).when(_truthy(c2), c2).when(_truthy(c3), c3)
            return X.parse_price_strict(F.try_variant_get(chosen, "$", "string"))
        return let(_get(it, "$.offers"), pick)

    per_block = F.transform(_jsonld_blocks(elements),
                            lambda b: F.transform(_until_bad(_items(b), bad), price_of))
    return first(F.filter(F.flatten(per_block), lambda p: p.isNotNull()))


def jsonld_locality(elements: Column = None) -> Column:
    """First non-empty address.addressLocality text of the JSON-LD items."""
    elements = F.col("elements") if elements is None else elements
    def bad(it):
        return let(_get(it, "$.address"), lambda addr: ~_is_object(it) | (addr.isNotNull() & ~_is_object(addr)))

    def loc_of(it):
        return F.try_variant_get(it, "$.address.addressLocality", "string")

    per_block = F.transform(_jsonld_blocks(elements), lambda b: F.transform(_until_bad(_items(b), bad), loc_of))
    return first(F.filter(F.flatten(per_block), lambda s: s.isNotNull() & (s != "")))


def avito_attribute_pairs(elements: Column = None) -> Column:
    """(label, value) pairs of the attribute blocks, document order, with at least two spans each."""
    elements = F.col("elements") if elements is None else elements
    blocks = select(elements, "div", cls=AVITO["attr_block"])
    holders = F.transform(blocks, lambda b: index_of(below(elements, b["i"], "div", cls=AVITO["attr_pair"])))
    spans = F.transform(F.filter(holders, lambda h: h.isNotNull()),
                        lambda h: F.transform(below(elements, h, "span"), lambda e: e["text"]))
    return F.transform(F.filter(spans, lambda sp: F.size(sp) >= 2),
                       lambda sp: F.struct(sp[1].alias("k"), sp[0].alias("v")))


def last_wins_map(pairs: Column) -> Column:
    """Map of (k, v) pairs where a later pair replaces an earlier one with the same key."""
    kept = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
                                                   lambda q: q["k"] == p["k"]))
    return F.map_from_entries(kept)


def avito_surface_text(attributes: Column) -> Column:
    return F.when(F.array_contains(F.map_keys(attributes), "Surface totale"), attributes["Surface totale"]) \
            .otherwise(F.try_element_at(attributes, F.lit("Surface habitable")))


def _get_or_empty(attributes: Column, key: str) -> Column:
    return F.coalesce(F.try_element_at(attributes, F.lit(key)), F.lit(""))


# Mubawab fields

def mubawab_title(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "h1", cls=MUBAWAB["title"]))


def mubawab_price_text(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "h3", cls=MUBAWAB["price"]))


def mubawab_location(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return _text_of(select(elements, "h3", cls=MUBAWAB["location"]))


def mubawab_description(elements: Column = None) -> Column:
    elements = F.col("elements") if elements is None else elements
    return first(within_any(elements, "p", "div", MUBAWAB["description"]))["text"]


def mubawab_attribute_pairs(elements: Column = None) -> Column:
    """Chip keys by first matching test, then label/value features; later pairs win."""
    elements = F.col("elements") if elements is None else elements
    chips = within_any(elements, "span", "div", MUBAWAB["chip"])

    def chip(e):
        t = e["text"]
        low = F.lower(t)
        token = F.try_element_at(F.split(X.strip_unicode(t), r"(?U)\s+"), F.lit(1))
        key = (F.when(t.contains("m²"), F.lit("Surface"))
               .when(low.contains("chambre"), F.lit("Chambres"))
               .when(low.contains("salle") & low.contains("bain"), F.lit("Salles de bain"))
               .when(low.contains("pièce"), F.lit("Pièces")))
        val = F.when(t.contains("m²"), t).otherwise(token)
        return let(F.struct(key.alias("k"), val.alias("v")), lambda kv: F.when(kv["k"].isNotNull(), kv))

    def feature(d):
        label = first(below(elements, d["i"], "p", cls=MUBAWAB["feature_label"]))["text"]
        value = first(below(elements, d["i"], "p", cls=MUBAWAB["feature_value"]))["text"]
        return let(F.struct(label.alias("k"), value.alias("v")),
                   lambda kv: F.when(kv["k"].isNotNull() & kv["v"].isNotNull(), kv))

    chip_pairs = F.transform(chips, chip)
    feat_pairs = F.transform(select(elements, "div", cls=MUBAWAB["feature"]), feature)
    return F.filter(F.concat(chip_pairs, feat_pairs), lambda p: p.isNotNull())


def _search_text(title: Column, description: Column, attributes: Column) -> Column:
    kv = F.concat_ws(" ", F.array_join(F.map_keys(attributes), " "), F.array_join(F.map_values(attributes), " "))
    return F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(description, F.lit("")), kv)


def amenity_columns(search: Column):
    return [X.amenity_flag(search, f).alias(f) for f in FLAGS]


def avito_fields(pages: DataFrame) -> DataFrame:
    """Every Avito field of each page (pages of other sources are left out)."""
    p = with_elements(pages.where(F.col("source") == "Avito"))
    p = p.select("*", avito_title().alias("titre"), avito_location().alias("location_text"),
                 avito_price_text().alias("price_text"), panel_price_text().alias("panel_text"),
                 meta_title().alias("og_title"), jsonld_price().alias("jsonld_prix"),
                 jsonld_locality().alias("locality"), text_node_price().alias("text_node_prix"),
                 last_wins_map(avito_attribute_pairs()).alias("attributes"),
                 avito_description().alias("description_full"))
    return p.drop("elements")


def price_cascade(df: DataFrame) -> DataFrame:
    """First non-NULL price of JSON-LD, panel, og:title and text-node strategies, with its name."""
    strategies = [("jsonld", F.col("jsonld_prix")), ("panel", X.parse_price_strict(F.col("panel_text"))),
                  ("og_title", meta_title_price(F.col("og_title"))), ("text_node", F.col("text_node_prix"))]
    prix = F.coalesce(*[c for _, c in strategies])
    name = F.lit(None).cast("string")
    for label, c in reversed(strategies):
        name = F.when(c.isNotNull(), F.lit(label)).otherwise(name)
    return df.withColumn("prix", prix).withColumn("strategy", name)


def extract_avito(pages: DataFrame) -> DataFrame:
    """Avito pages with a title, as rows of the listing schema (plus page_id)."""
    f = price_cascade(avito_fields(pages)).where(F.col("titre").isNotNull())
    ville = F.when(F.col("location_text").isNotNull(), X.city_after_comma(F.col("location_text"))) \
             .otherwise(X.city_after_comma(F.col("locality")))
    desc = F.coalesce(F.col("description_full"), F.lit(""))
    a = F.col("attributes")
    search = _search_text(F.col("titre"), desc, a)
    return f.select(
        "page_id", X.listing_id(F.col("url"), F.lit("Avito")).alias("id_annonce"), "url",
        F.lit("Avito").alias("source"), F.to_date("fetched_at").alias("date_scraping"), "titre", "prix",
        ville.alias("ville"), X.parse_surface(avito_surface_text(a)).alias("surface_m2"),
        _get_or_empty(a, "Chambres").alias("nb_chambres"), _get_or_empty(a, "Salle de bain").alias("nb_salles_bain"),
        _get_or_empty(a, "Étage").alias("etage"), F.substring(desc, 1, DESCRIPTION_MAX).alias("description"),
        X.keyword_type(F.concat_ws(" ", F.col("titre"), desc)).alias("type_bien"),
        *amenity_columns(search))


def mubawab_fields(pages: DataFrame) -> DataFrame:
    """Every Mubawab field of each page (pages of other sources are left out)."""
    p = with_elements(pages.where(F.col("source") == "Mubawab"))
    has_title = F.exists(F.col("elements"), lambda e: (e["tag"] == "h1") | ((e["tag"] == "h3") & F.array_contains(e["cls"], MUBAWAB["price"])))
    p = p.select("*", has_title.alias("has_title"), mubawab_title().alias("titre_el"),
                 mubawab_price_text().alias("price_text"), mubawab_location().alias("location_text"),
                 last_wins_map(mubawab_attribute_pairs()).alias("attributes"),
                 mubawab_description().alias("description_full"))
    return p.drop("elements")


def extract_mubawab(pages: DataFrame) -> DataFrame:
    """Mubawab pages with an h1 or a price heading, as rows of the listing schema."""
    f = mubawab_fields(pages).where(F.col("has_title"))
    titre = F.coalesce(F.col("titre_el"), F.lit(""))
    a = F.col("attributes")
    desc = F.coalesce(F.col("description_full"), F.lit(""))
    ville = F.coalesce(X.city_after_preposition(F.col("location_text")), F.lit(""))
    search = _search_text(titre, desc, a)
    return f.select(
        "page_id", X.listing_id(F.col("url"), F.lit("Mubawab")).alias("id_annonce"), "url",
        F.lit("Mubawab").alias("source"), F.to_date("fetched_at").alias("date_scraping"), titre.alias("titre"),
        X.parse_price_plain(F.col("price_text")).alias("prix"), ville.alias("ville"),
        X.parse_surface(F.try_element_at(a, F.lit("Surface"))).alias("surface_m2"),
        _get_or_empty(a, "Chambres").alias("nb_chambres"), _get_or_empty(a, "Salles de bain").alias("nb_salles_bain"),
        _get_or_empty(a, "Étage du bien").alias("etage"), F.substring(desc, 1, DESCRIPTION_MAX).alias("description"),
        X.keyword_type(F.concat_ws(" ", titre, _get_or_empty(a, "Type de bien"))).alias("type_bien"),
        *amenity_columns(search))


def without_dots(url: Column) -> Column:
    """The url with ``.`` and ``..`` segments of its path worked off; other urls stay as they are."""
    site = "^[^:/?#]+://[^/?#]*"
    segments = F.split(F.regexp_extract(url, f"{site}([^?#]*)", 1), "/")
    # The first segment, before the leading slash, is empty and always stays.
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda path, s: F.when(s == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
                       .when(s == ".", path).otherwise(F.array_append(path, s)))
    kept = F.when(F.element_at(segments, -1).isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    rest = F.regexp_extract(url, r"^[^?#]*([\s\S]*)$", 1)
    return F.when(url.rlike(site + r"[^?#]*/\.\.?(/|$|\?|#)"), F.concat(F.regexp_extract(url, site, 0), F.array_join(kept, "/"), rest)).otherwise(url)


def resolve_link(base: Column, href: Column) -> Column:
    """Absolute form of ``href`` on the page at ``base``, as a browser resolves it."""
    scheme = F.parse_url(base, F.lit("PROTOCOL"))
    origin = F.concat(scheme, F.lit("://"), F.parse_url(base, F.lit("AUTHORITY")))
    no_frag = F.regexp_replace(base, "#.*$", "")
    no_query = F.regexp_replace(no_frag, r"\?.*$", "")
    directory = F.regexp_replace(no_query, "[^/]*$", "")
    h = F.trim(href)
    return without_dots(F.when(h.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), h)
                        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
                        .when(h.startswith("/"), F.concat(origin, h))
                        .when(h.startswith("?"), F.concat(no_query, h))
                        .when(h.startswith("#"), F.concat(no_frag, h))
                        .when(h == "", no_frag)
                        .otherwise(F.concat(directory, h)))


# Link tests per source: substrings an absolute listing link must contain.
LINK_RULES = {
    "Avito": ["/fr/", "/appartement", "avito.example"],
    "Mubawab": ["/appartement-", "mubawab.example"],
}


def harvest_links(pages: DataFrame, keep=("page_id", "source")) -> DataFrame:
    """Distinct absolute listing links per result page, with the page's columns ``keep``.

    Links are resolved, tested and de-duplicated inside each page's own
    array, so the result needs no shuffle.
    """
    p = with_elements(pages)
    hrefs = F.transform(select(F.col("elements"), "a", where=lambda e: attr(e, "href").isNotNull()),
                        lambda e: resolve_link(F.col("url"), attr(e, "href")))

    def is_listing(link):
        cond = F.lit(False)
        for source, parts in LINK_RULES.items():
            c = F.col("source") == source
            for s in parts:
                c = c & link.contains(s)
            cond = cond | c
        return cond

    links = F.array_distinct(F.filter(hrefs, is_listing))
    return p.select(*keep, F.explode(links).alias("link"))


def links_to_fetch(results: DataFrame, *fetched: DataFrame) -> DataFrame:
    """Listing links on result pages that no table of ``fetched`` (url) holds, with the pages that show them.

    Links that differ only in their fragment are one.
    """
    link = F.substring_index("link", "#", 1).alias("link")
    shown = harvest_links(results, keep=("page_id", "source", "fetched_at")).groupBy("source", link).agg(
        F.countDistinct("page_id").alias("n_pages"), F.max("fetched_at").alias("vu_le"))
    for table in fetched:
        shown = shown.join(table.select(F.substring_index("url", "#", 1).alias("link")), "link", "left_anti")
    return shown.select("source", "link", "n_pages", "vu_le")
