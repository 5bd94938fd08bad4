"""Complaint terms against a plain-Python count."""

import os
import re
import unicodedata
from collections import Counter

from martkit.jobs import core, reports


def words(text):
    pieces = re.split(r"[^\w]|_", text.lower())
    out = set()
    for p in pieces:
        if len(p) >= 3 and all(unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd" for ch in p):
            out.add(p)
    return out


def test_negative_comment_terms_match_python(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    staged = core.staged_feedback(spark, sf).where("rating_category = 'Negative' and has_comment")
    per_product = {}
    for r in staged.select("product_id", "comment").collect():
        per_product.setdefault(r.product_id, Counter()).update(words(r.comment))
    expected = set()
    for product, counts in per_product.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for rank, (term, n) in enumerate(ranked, 1):
            expected.add((product, term, rank, n))
    got = {(r.product_id, r.term, r.rank, r.comments) for r in reports.negative_comment_terms(spark, sf).collect()}
    assert got == expected
