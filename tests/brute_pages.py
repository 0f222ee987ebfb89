"""A plain-Python reading of the page rules, used to check the Spark page jobs row by row."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.parent, self.children = tag, parent, []
        self.attrs = {}
        for k, v in attrs:
            self.attrs.setdefault(k, v or "")
        self.classes = self.attrs.get("class", "").split()

    def raw_text(self):
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    def text(self):
        return re.sub(r"[ \t\n\r\f]+", " ", self.raw_text()).strip(" ")

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def first_text_child(self):
        for c in self.children:
            if isinstance(c, str):
                return c
        return None


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        n = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(n)
        if tag not in VOID:
            self.stack.append(n)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if len(self.stack) > 1:
            top = self.stack[-1]
            if top.children and isinstance(top.children[-1], str):
                top.children[-1] += data
            else:
                top.children.append(data)


def parse(html):
    b = Builder()
    b.feed(html)
    b.close()
    return b.root


def find_all(root, tag=None, cls=None, cls_part=None, pred=None):
    out = []
    for n in root.walk():
        if tag and n.tag != tag:
            continue
        if cls and cls not in n.classes:
            continue
        if cls_part and not any(cls_part in c for c in n.classes):
            continue
        if pred and not pred(n):
            continue
        out.append(n)
    return out


def first(lst):
    return lst[0] if lst else None


def strict_price(text):
    if text is None:
        return None
    t = re.sub(r"[\s  ]", "", str(text)).replace("DH", "").replace("MAD", "").replace(",", "")
    if not re.fullmatch(r"[0-9.]+", t):
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return v if v >= 10000 else None


def plain_price(text):
    if text is None:
        return None
    t = text.replace(" ", "").replace(" ", "").replace("DH", "").replace(",", "")
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", t) or not re.search(r"[0-9]", t):
        return None
    return float(t)


def surface(text):
    if text is None:
        return None
    t = text.replace("m²", "").replace(" ", "").strip()
    if not re.fullmatch(r"[0-9.]+", t):
        return None
    try:
        return float(int(float(t)))
    except ValueError:
        return None


def city_comma(text):
    if text is None:
        return None
    return text.split(",")[-1].strip().replace("Grand ", "").strip()


def city_prep(text):
    if text is None:
        return None
    if " à " in text:
        return text.split(" à ")[-1].strip()
    return text.split(",")[-1].strip()


class Num:
    """A JSON number that keeps its written text."""

    def __init__(self, s):
        self.s = s

    def __bool__(self):
        return float(self.s) != 0

    def __str__(self):
        return self.s


def ld_items(root):
    for s in find_all(root, "script", pred=lambda n: n.attrs.get("type") == "application/ld+json"):
        try:
            ld = json.loads(s.raw_text(), parse_int=Num, parse_float=Num)
        except ValueError:
            continue
        yield ld if isinstance(ld, list) else [ld]


def ld_price(root):
    for items in ld_items(root):
        for it in items:
            if not isinstance(it, dict):
                break
            offers = it.get("offers", {})
            if not isinstance(offers, dict):
                break
            raw = offers.get("price") or offers.get("lowPrice") or it.get("price")
            if raw:
                text = "true" if raw is True else str(raw)
                p = strict_price(text) if not isinstance(raw, (dict, list)) else None
                if p:
                    return p
    return None


def ld_locality(root):
    for items in ld_items(root):
        for it in items:
            if not isinstance(it, dict):
                break
            addr = it.get("address", {})
            if not isinstance(addr, dict):
                break
            loc = addr.get("addressLocality")
            if isinstance(loc, str) and loc:
                return loc
    return None


def panel_text(root):
    panel = first(find_all(root, "div", cls="panel-body"))
    if panel is None:
        return None
    span = first(find_all(panel, "span"))
    if span is None or any(isinstance(c, Node) for c in span.children):
        return None
    return span.text()


def og_title(root):
    m = first(find_all(root, "meta", pred=lambda n: n.attrs.get("property") == "og:title"))
    return None if m is None else m.attrs.get("content")


def og_price(title):
    if title is None:
        return None
    m = re.search(r"([\d\s]+)\s*DH", title)
    return strict_price(m.group(0)) if m else None


def text_node_price(root):
    body = first(find_all(root, "body"))
    if body is None:
        return None
    for n in body.walk():
        own = n.first_text_child()
        if own is None or "DH" not in own or "DH/" in own:
            continue
        if len(re.sub(r"[ \t\n\r\f]+", " ", own).strip(" ")) >= 30:
            continue
        t = n.text()
        if re.search(r"[0-9]", t):
            p = strict_price(t)
            if p is not None:
                return p
    return None


def avito_attributes(root):
    out = {}
    for b in find_all(root, "div", cls="sc-cd1c365e-1"):
        holder = first(find_all(b, "div", cls="sc-cd1c365e-2"))
        if holder is None:
            continue
        spans = find_all(holder, "span")
        if len(spans) >= 2:
            out.pop(spans[1].text(), None)
            out[spans[1].text()] = spans[0].text()
    return out


def mubawab_attributes(root):
    out = {}
    chips = {id(n) for d in find_all(root, "div", cls="adDetailFeature") for n in find_all(d, "span")}
    for s in find_all(root, "span", pred=lambda n: id(n) in chips):
        t = s.text()
        low = t.lower()
        toks = t.split()
        tok = toks[0] if toks else None
        if "m²" in t:
            out["Surface"] = t
        elif "chambre" in low:
            out["Chambres"] = tok
        elif "salle" in low and "bain" in low:
            out["Salles de bain"] = tok
        elif "pièce" in low:
            out["Pièces"] = tok
    for d in find_all(root, "div", cls="adMainFeature"):
        lab = first(find_all(d, "p", cls="adMainFeatureContentLabel"))
        val = first(find_all(d, "p", cls="adMainFeatureContentValue"))
        if lab is not None and val is not None:
            out[lab.text()] = val.text()
    return out


TYPES = [("appartement", "Appartement"), ("villa", "Villa"), ("maison", "Maison"), ("riad", "Riad"),
         ("duplex", "Duplex"), ("studio", "Studio"), ("bureau", "Bureau"), ("local", "Local Commercial")]


def classify(text):
    low = text.lower()
    for k, v in TYPES:
        if k in low:
            return v
    return "Appartement"


def flags(text):
    low = text.lower()
    return {"parking": int("parking" in low or "garage" in low), "ascenseur": int("ascenseur" in low),
            "balcon": int("balcon" in low or "terrasse" in low), "piscine": int("piscine" in low),
            "jardin": int("jardin" in low)}


def search_text(title, desc, attrs):
    return " ".join([title or "", desc or "", " ".join(attrs.keys()), " ".join(attrs.values())])


def listing_id(url, source):
    last = url.split("/")[-1]
    return (last.split(".")[0] if source == "Avito" else last.split("-")[0])[:50]


def avito(page_id, url, fetched_at, html):
    r = parse(html)
    title = first(find_all(r, "h1"))
    loc = first(find_all(r, "span", cls="sc-16573058-17"))
    desc_el = first(find_all(r, "div", cls="sc-9bb253d7-0"))
    attrs = avito_attributes(r)
    desc = desc_el.text() if desc_el is not None else ""
    stext = attrs.get("Surface totale") if "Surface totale" in attrs else attrs.get("Surface habitable")
    pt = first(find_all(r, "p", cls_part="lnEFFR"))
    loc_text = None if loc is None else loc.text()
    cascade = [("jsonld", ld_price(r)), ("panel", strict_price(panel_text(r))), ("og_title", og_price(og_title(r))),
               ("text_node", text_node_price(r))]
    win = next(((k, v) for k, v in cascade if v is not None), (None, None))
    titre = None if title is None else title.text()
    ville = city_comma(loc_text) if loc is not None else city_comma(ld_locality(r))
    return {
        "page_id": page_id, "titre": titre, "location_text": loc_text, "price_text": None if pt is None else pt.text(),
        "strict_prix": strict_price(None if pt is None else pt.text()), "jsonld_prix": ld_price(r),
        "locality": ld_locality(r), "ville_comma": city_comma(loc_text), "ville_ld": city_comma(ld_locality(r)),
        "panel_text": panel_text(r), "og_title": og_title(r),
        "og_prix": og_price(og_title(r)), "text_node_prix": text_node_price(r), "prix": win[1], "strategy": win[0],
        "attributes": attrs, "surface_text": stext, "surface_m2": surface(stext), "ville": ville,
        "description": desc[:500], "type_bien": classify((titre or "") + " " + desc),
        **flags(search_text(titre, desc, attrs)), "id_annonce": listing_id(url, "Avito"),
        "date_scraping": fetched_at.date(), "has_title": title is not None,
    }


def mubawab(page_id, url, fetched_at, html):
    r = parse(html)
    h1 = first(find_all(r, "h1"))
    title = first(find_all(r, "h1", cls="searchTitle"))
    price = first(find_all(r, "h3", cls="orangeTit"))
    loc = first(find_all(r, "h3", cls="greyTit"))
    inside_block = {id(n) for d in find_all(r, "div", cls="blockProp") for n in find_all(d, "p")}
    p = first(find_all(r, "p", pred=lambda n: id(n) in inside_block))
    attrs = mubawab_attributes(r)
    titre = title.text() if title is not None else ""
    desc = p.text() if p is not None else ""
    return {
        "page_id": page_id, "titre": titre, "price_text": None if price is None else price.text(),
        "prix": plain_price(None if price is None else price.text()),
        "location_text": None if loc is None else loc.text(),
        "ville": city_prep(loc.text()) if loc is not None else "",
        "ville_prep": city_prep(None if loc is None else loc.text()),
        "attributes": attrs, "surface_m2": surface(attrs.get("Surface")),
        "nb_chambres": attrs.get("Chambres", ""), "nb_salles_bain": attrs.get("Salles de bain", ""),
        "etage": attrs.get("Étage du bien", ""), "type_page": attrs.get("Type de bien", ""),
        "description": desc[:500], "type_bien": classify(titre + " " + attrs.get("Type de bien", "")),
        **flags(search_text(titre, desc, attrs)), "id_annonce": listing_id(url, "Mubawab"),
        "date_scraping": fetched_at.date(), "has_title": h1 is not None or price is not None,
    }


def links(page_url, source, html):
    rules = {"Avito": ["/fr/", "/appartement", "avito.example"], "Mubawab": ["/appartement-", "mubawab.example"]}
    out = set()
    for a in find_all(parse(html), "a", pred=lambda n: "href" in n.attrs):
        link = urljoin(page_url, a.attrs["href"].strip())
        if source in rules and all(s in link for s in rules[source]):
            out.add(link)
    return out
