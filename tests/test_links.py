"""Link resolution against a plain-Python reading of the rules on the sf0.01 notes."""

import os
import re
from collections import Counter
from urllib.parse import unquote

from weblens import catalog

HEADER = re.compile(r"\A(?:---|\+\+\+)[ \t]*\r?\n.*?^(?:---|\+\+\+)[ \t]*(?:\r?\n|\Z)", re.S | re.M)
FENCE = re.compile(r"^[ \t]*(`{3,}+|~{3,}+)[^\n]*\n.*?(?:^[ \t]*\1[`~]*[ \t]*$|\Z)", re.S | re.M)
LINK = re.compile(r"(?<!!)(\[\[[^\[\]\n]+\]\]|\[[^\[\]\n]*\]\([^()\s]*(?:[ \t]+\"[^\"\n]*\")?\))")


def _slug(path):
    path = path.strip("/")
    path = re.sub(r"\.(md|html)$", "", path)
    segs = []
    for seg in path.split("/"):
        seg = re.sub(r"[\t\n\x0b\x0c\r \x85\xa0  -     　]", "-", seg)
        seg = seg.replace("&", "-and-").replace("%", "-percent")
        segs.append(re.sub(r"[?#]", "", seg))
    s = "/".join(segs).rstrip("/")
    return re.sub(r"(^|/)_index$", r"\1index", s)


def _simple(slug):
    s = re.sub(r"(^|/)index$", r"\1", slug).strip("/")
    return s or "/"


def _anchor(text):
    s = text.strip().lower()
    s = "".join(ch for ch in s if ch.isalnum() or ch in "-_ " or __import__("unicodedata").category(ch).startswith("M"))
    return s.replace(" ", "-")


def _decode(t):
    try:
        return unquote(t, errors="strict")
    except UnicodeDecodeError:
        return t


def _fold(path):
    out = []
    for seg in path.split("/"):
        if seg in (".", ""):
            continue
        if seg == "..":
            out = out[:-1]
        else:
            out.append(seg)
    return "/".join(out)


def test_links_match_rules(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    docs = catalog._pub(spark, d).select("slug", "body_text").collect()
    names = Counter(s.slug.split("/")[-1] for s in docs)
    by_name = {s.slug.split("/")[-1]: s.slug for s in docs}
    want_urls, want_links = set(), set()
    for doc in docs:
        body = HEADER.sub("", doc.body_text, count=1)
        body = re.sub(r"`[^`\n]*`", "", FENCE.sub("", body))
        depth = len(doc.slug.split("/")) - 1
        root = "../" * depth if depth else "./"
        ordinal = 0
        for m in LINK.findall(body):
            target = (m[2:-2].split("|")[0] if m.startswith("[[") else re.search(r"\]\(([^()\s]*)", m).group(1)).strip()
            if not target or target.startswith("#") or re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", target):
                continue
            ordinal += 1
            dec = _decode(target)
            path, _, anc = dec.partition("#")
            anc = "#" + _anchor(anc) if "#" in dec else ""
            path = re.sub(r"\.md$", "", path)
            if re.match(r"^\.\.?/", path):
                folder = doc.slug.rsplit("/", 1)[0] if "/" in doc.slug else ""
                path = _fold(folder + "/" + path)
                dst = _simple(_slug(path))
            else:
                dst = _simple(_slug(path))
                if names.get(dst) == 1:
                    dst = _simple(by_name[dst])
            want_links.add((_simple(doc.slug), dst))
            want_urls.add((_simple(doc.slug), ordinal, target, root + ("" if dst == "/" else dst) + anc))
    assert {(r.src, r.dst) for r in catalog.doc_links(spark, d).collect()} == want_links
    got_urls = {(r.src, r.ord, r.target, r.url) for r in catalog.link_urls(spark, d).collect()}
    assert got_urls == want_urls
