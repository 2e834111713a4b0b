"""The manifest and its proofs against a plain hash tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cohortkit.llm.manifest import build_manifest, rank_index, verify, with_places

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, run string"  # the last names are used inside


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return h(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def plain_tree(digests):
    """The root, and each leaf's siblings one after another."""
    proofs, at, level = [""] * len(digests), list(range(len(digests))), digests
    while len(level) > 1:
        proofs = [p + "".join(level[k] for k in range(a // 2 * 2, min(a // 2 * 2 + 2, len(level))) if k != a) for p, a in zip(proofs, at)]
        level, at = [h(*level[k : k + 2]) for k in range(0, len(level), 2)], [a // 2 for a in at]
    return level[0], proofs


def plain_manifest(rows):
    langs = {}
    for row in sorted(rows, key=lambda r: r[0]):
        langs.setdefault(row[2], []).append(row)
    names = sorted(langs, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([plain_leaf(row) for row in langs[name]]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = {}
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for row, proof in zip(langs[name], proofs):
            found[row[0]] = (plain_leaf(row), subroot, root, h(proof + rest))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: dense and scattered ids, and langs of one to 2,500 rows."""
    rows = [(k * 37 - 40_000, f"s{k % 3}", "a", k, f"text {k} é漢") for k in range(2500)]
    rows += [(k + 5_000_000, None, "b", None, None) for k in range(1025)]
    rows += [(k * 10**15, "", lang, 0, "") for k, lang in enumerate([None, "", "é", "z", "Z", "é"], start=1)]
    return [(*row, 1, "x") for row in rows]


def test_every_document_is_proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = spark.createDataFrame([(*r[:3], r[3] + 1 if r[3] and r[0] % 5 == 0 else r[3], *r[4:]) for r in rows], SCHEMA)
    found = {row.doc_id: row for row in verify(changed, build_manifest(docs)).collect()}
    want = plain_manifest(rows)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in found.items()} == want
    for row in rows:
        tampered = bool(row[3]) and row[0] % 5 == 0
        proof = found[row[0]]
        assert proof.verified == (proof.folded_root == proof.root) == (not tampered)
    # Put one changed row in its place: the plain root of that table is where its proof leads.
    k = next(k for k, row in enumerate(rows) if row[3] and row[0] % 5 == 0)
    other = [*rows[:k], (*rows[k][:3], rows[k][3] + 1, *rows[k][4:]), *rows[k + 1 :]]
    assert plain_manifest(other)[rows[k][0]][2] == found[rows[k][0]].folded_root


def test_lost_added_and_repeated_rows(spark):
    row = lambda k, text="t": (k, "s", "a", 1, text, 1, "x")
    manifest = build_manifest(spark.createDataFrame([row(1), row(2), row(3), row(3), row(4), row(4, "u"), row(None)], SCHEMA))
    docs = spark.createDataFrame([row(2), row(3), row(3), row(4, "u"), row(4), row(5), row(None)], SCHEMA)
    found = {r.doc_id: (r.verified, r.leaf is None, r.claimed is None) for r in verify(docs, manifest).collect()}
    assert found == {1: (False, False, True), 2: (True, False, False), 3: (True, False, False), 4: (True, False, False), 5: (False, True, False)}
    once = spark.createDataFrame([row(3), row(4)], SCHEMA)
    assert {r.doc_id for r in verify(once, manifest).collect() if r.verified} == set()


def test_places_count_smaller_ids(spark, rows):
    ids = [(row[2], row[0]) for row in rows]
    table = spark.createDataFrame(ids, "lang string, doc_id long")
    asked = table.union(spark.createDataFrame([("a", 1), ("none", 1)], table.schema))
    got = {(r.lang, r.doc_id): r.place for r in with_places(asked, rank_index(table)).collect()}
    own = lambda lang: sorted(k for name, k in ids if name == lang)
    assert got == {(lang, k): own(lang).index(k) for lang, k in ids} | {("a", 1): None, ("none", 1): None}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(7, None, None, None, None, 1, "x")], SCHEMA)
    proof = verify(one, build_manifest(one)).first()
    assert proof.verified and proof.leaf == proof.root == h("1:7----") and proof.proof_sha256 == h("")
    empty = one.limit(0)
    assert build_manifest(empty).root is None
    assert verify(empty, build_manifest(empty)).count() == 0
