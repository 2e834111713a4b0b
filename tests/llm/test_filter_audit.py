"""The filter audit against a plain version, and the term matrix against counted words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cohortkit.llm.filter_audit import audit_filters
from cohortkit.llm.term_matrix import term_matrix
from cohortkit.workspace import job_dir

SCHEMA = "doc_id long, source string, text string, words string, part int"  # the last names are used inside


def made_up_rows():
    """Texts that fail every mixture of the filters, copies, and odd rows."""
    draw, rows = random.Random(8), []
    for k in range(160):
        pool = [f"w{n}" for n in range(draw.choice([30, 900]))]
        words = draw.choices(pool, k=draw.choice([0, 3, 190, 260]))
        text = draw.choice([" ", "\n\t", "  "]).join(words)
        text = text.upper() if draw.random() < 0.3 else text
        rows.append((k, draw.choice(["a", "b", "", None]), text + draw.choice(["", "", " #", " é漢🙂"])))
    rows += [(200 + k, draw.choice("ab"), draw.choice(rows)[2]) for k in range(60)]
    rows += [(300, "a", None), (301, "b", ""), (302, "a", " \x0b"), (303, "c", "X" * 70_000), (304, "c", "a b " * 40_000)]
    rows += [(305, "a", "same id and text")] * 3 + [(None, "a", "same id and text")] * 2 + [(305, "b", "other text")]
    return rows


def plain_audit(rows, labels):
    first, found = {}, Counter()
    for doc_id, _, text in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    tested = []
    for doc_id, source, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        tested.append((source or "", {f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (good, toxic) in tested:
            for step, name in enumerate(order, 1):
                gone, key = bool(fails & set(order[: step - 1])), (part, order, step)
                removed = name in fails and not gone
                found[*key, "kept"] += not gone and not removed
                found[*key, "removed"] += removed
                found[*key, "redundant"] += name in fails and gone
                found[*key, "unique_fails"] += fails == {name}
                found[*key, "good_lost"] += removed and good == 1
                found[*key, "toxic_lost"] += removed and toxic == 1
                found[part, name] += removed
    return found


def test_audit_matches_a_plain_version(spark):
    rows = made_up_rows()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 300, 3)} | {1: (None, None)}
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    want = plain_audit(rows, labels)
    got = audit_filters(docs, marks).collect()
    assert len(got) == 4 * 120 * 5
    for row in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert row[name] == want[row.part, row.filter_order, row.step, name], (row, name)
        assert row.shapley == want[row.part, row.filter_order[row.step - 1]]


def test_no_documents_give_no_rows(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), marks).count() == 0


@pytest.mark.parametrize("shard_bytes", [300, 4 << 20])
def test_matrix_holds_the_words_of_each_text(spark, shard_bytes):
    texts = {k: text for k, (_, _, text) in enumerate(made_up_rows()) if not text or len(text) < 10_000}
    work_dir = job_dir(spark, "test")
    matrix = term_matrix(spark.createDataFrame(list(texts.items()), "key long, text string"), work_dir, shard_bytes)
    names = {row.number: row.word for row in spark.read.parquet(f"{work_dir}/dictionary").collect()}
    assert len(set(names.values())) == len(names)
    rows = {}
    for shard in matrix.collect():
        ends, terms, counts = (np.frombuffer(shard[c], dtype="<i4") for c in ("row_ends", "terms", "counts"))
        for document, begin, end in zip(shard.documents, [0, *ends], ends):
            rows[document.key] = {names[shard["columns"][t]]: n for t, n in zip(terms[begin:end], counts[begin:end].tolist())}
    assert rows == {k: Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text in texts.items()}
