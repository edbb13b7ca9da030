"""A plain-Python reading of feed pages, used as the brute-force reference in tests."""

from __future__ import annotations

import xml.etree.ElementTree as ET

ATOM = "{http://www.w3.org/2005/Atom}"
PP = "{http://papers.example.org/schemas/atom}"
OS = "{http://a9.com/-/spec/opensearch/1.1/}"


def _text(el):
    if el is None:
        return None
    return (el.text or "").strip(" \t\r\n")


def classify(status: int, body: str):
    """(status, entries, total) of one page, entries as dicts."""
    if status != 200:
        return "http_error", [], None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", [], None
    if root.tag != f"{ATOM}feed":
        return "malformed", [], None
    total_el = root.find(f"{OS}totalResults")
    total = int(total_el.text.strip()) if total_el is not None and total_el.text else None
    entries = []
    for e in root.findall(f"{ATOM}entry"):
        entries.append({
            "id": _text(e.find(f"{ATOM}id")),
            "title": _text(e.find(f"{ATOM}title")),
            "summary": _text(e.find(f"{ATOM}summary")),
            "published": _text(e.find(f"{ATOM}published")),
            "updated": _text(e.find(f"{ATOM}updated")),
            "authors": [_text(a.find(f"{ATOM}name")) for a in e.findall(f"{ATOM}author")],
            "comment": _text(e.find(f"{PP}comment")),
            "terms": [c.get("term") for c in e.findall(f"{ATOM}category")],
        })
    return ("ok" if entries else "empty"), entries, total
