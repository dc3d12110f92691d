"""Fingerprints of documents beside their edited versions and the documents after them."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from farelink.llm.queries import document_fingerprints


def _likeness(a: str, b: str) -> float:
    """Generalised Jaccard similarity of the words of two texts."""
    one, two = Counter(a.split()), Counter(b.split())
    return sum((one & two).values()) / sum((one | two).values()) if one or two else 1.0


def test_texts_are_edited_and_compared_with_the_next(spark, tmp_path):
    """Made-up texts: near copies, an empty and a missing one, and characters of several bytes."""
    base = " ".join(f"word{i % 170}" for i in range(400))
    rows = [(7, base), (3, base + " more"), (12, "é🎉 " * 50), (20, None), (21, ""), (30, "other text " * 9),
            (41, base[:1500]), (50, "abc")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    texts = {3: base + " more", 7: base, 12: "é🎉 " * 50, 20: "", 21: "", 30: "other text " * 9, 41: base[:1500], 50: "abc"}
    found = document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(texts)
    after = dict(zip(texts, [*list(texts)[1:], 3]))
    for r in found:
        text, following = texts[r.doc_id], texts[after[r.doc_id]]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        # Forty samples are off by more than this once in thousands of pairs.
        assert r.near_edited == pytest.approx(_likeness(text, edited), abs=0.3)
        assert r.near_next == pytest.approx(_likeness(text, following), abs=0.3)
        assert (r.fingerprint == r.edited_fingerprint) == (text.split() == edited.split())
