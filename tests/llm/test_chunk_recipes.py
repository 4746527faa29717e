"""Exact copies against a dictionary of normalised texts."""

import hashlib
import random
import re

from tillcast.llm import chunk_recipes


def made_up_rows():
    """Invented texts with copies that differ in white space, near copies, a hot text, and texts without a place to cut."""
    rng = random.Random(3)
    long = [" ".join(rng.choice("abc lake moon over 14 Brig gamma. IDEA hat".split(" ")) for _ in range(6000)) for _ in range(3)]
    texts = [None, "", " ", "\n\t ", "one", "One", "x" * 30_000, "x" * 30_001, *long, long[0].replace(" ", "\n ", 40), long[1][:-1]]
    rows = [(i, texts[rng.randrange(len(texts))] if i > 40 else texts[i % len(texts)]) for i in range(90)]
    return rows + [(100 + i, "hot  text") for i in range(60)] + [(7, rows[7][1]), (7, rows[7][1]), (None, "hot text"), (None, "alone")]


def test_groups_match_a_dictionary_of_texts(spark):
    rows = made_up_rows()
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups = {}
    for (doc_id, _), text in zip(rows, normal):
        groups.setdefault(text, []).append(doc_id)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, recipe string, part int").repartition(5)
    found = chunk_recipes.equal_texts(table).collect()
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    key = lambda r: (r[0] is not None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(
        ((d, first[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for (d, _), t in zip(rows, normal)), key=key)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)  # one row of each text, repeated ids or not
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert chunk_recipes.equal_texts(table.limit(0)).count() == 0


def test_chunks_join_to_the_text_and_are_shared_between_documents(spark):
    rows = [r for r in made_up_rows() if r[1]]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    text = chunk_recipes.normalized(table.text)
    for r in table.select(text.alias("text"), chunk_recipes.chunks(text).alias("chunks")).collect():
        assert "".join(r.chunks) == r.text and max(map(len, r.chunks)) <= 8192
    body = max((t for _, t in rows), key=lambda t: t.count(" "))
    pair = spark.createDataFrame([(1, body), (2, "some other words before it " + body)], "doc_id long, text string")
    both, one = (chunk_recipes.distinct_chunks(x).count() for x in (pair, pair.limit(1)))
    assert both < 1.2 * one


def test_identifiers_shared_by_different_chunks_are_replaced(spark, monkeypatch):
    real = chunk_recipes.identifier
    # Under the first salt all chunks of the same length look alike.
    monkeypatch.setattr(chunk_recipes, "identifier", lambda c, salt: real(chunk_recipes.F.length(c).cast("string") if salt == 0 else c, salt))
    table = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "abc")], "doc_id long, text string")
    assert chunk_recipes.verified_salt(table) == 1
    assert {r.doc_id: r.group_size for r in chunk_recipes.equal_texts(table).collect()} == {1: 2, 2: 1, 3: 2}
