"""Each text operator on small made-up rows, against a plain version of the same result."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import archive_audit, chat, decontamination, exact_dedup, html_text, language_id, quality, sharding
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.packing import byte_tokenizer, pack
from cohortkit.workspace import job_dir

WORDS = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, count long, bucket string"  # two columns with names used inside


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, near copies, exact copies, and odd rows."""
    draw = random.Random(3)
    out = [" ".join(draw.choices(WORDS, k=draw.choice([2, 8, 40, 200]))) for _ in range(60)]
    base = draw.choices(WORDS, k=120)
    for changed in range(12):
        copy = list(base)
        for place in draw.sample(range(120), changed % 7):
            copy[place] = "changed"
        out.append(" ".join(copy))
    return [*out, out[0], out[0].upper(), "", None, " \n ", "É é 漢字 🙂", "one", "x" * 50_000, "a b " * 20_000, "a<|endoftext|>b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, text, 1, "b") for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def jaccard_groups(texts, width, percent):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append(set(zip(*(words[k:] for k in range(width)))) if len(words) >= width else {tuple(words)} - {()})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("width", "percent", "tile"), [(3, 90, 2_000_000), (5, 80, 300)])
def test_near_duplicates_match_all_pairs(docs, texts, width, percent, tile):
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, width, percent, tile).collect()}
    assert got == jaccard_groups(texts, width, percent)


def test_copies_of_a_text_are_compared_once(spark):
    text = " ".join(WORDS[:100])
    rows = spark.createDataFrame([(1, text)] * 50 + [(2, text + " more")], "doc_id long, text string").repartition(4)
    work_dir = job_dir(spark, "test")
    got = near_duplicates(rows, work_dir=work_dir).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1)] * 50 + [(2, 1)]
    assert spark.read.parquet(f"{work_dir}/sets").count() == 2


def test_rows_without_an_id_link_others(spark):
    draw = random.Random(11)
    words = draw.choices(WORDS, k=200)
    texts = [" ".join([*words[:k], *draw.choices(WORDS, k=14), *words[k + 14 :]]) for k in (20, 150)]
    rows = [(1, texts[0]), (2, texts[1]), (None, " ".join(words)), (None, "alone here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (2, 1)]


def test_exact_duplicates_and_later_batches(spark, docs, texts):
    index = exact_dedup.new_index(spark)
    same = {}
    for k, text in enumerate(texts):
        same.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""), []).append(k)
    want = {
        (k, max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in same.items()
        for k in ids
    }
    assert {tuple(r) for r in exact_dedup.deduplicate(docs, index).collect()} == want
    later = spark.createDataFrame([(900, texts[0]), (901, "new"), (None, "NEW"), (None, "lone")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()}
    assert got == {(900, max(same[texts[0]]), False), (901, 901, True), (None, 901, False), (None, None, True)}


def test_a_repeated_batch_keeps_its_rows(spark, texts):
    index, schema = exact_dedup.new_index(spark), "doc_id long, text string"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    second = spark.createDataFrame([(3, "B"), (4, "c"), (5, "C")], schema)
    kept = lambda docs, batch: {r.doc_id for r in exact_dedup.deduplicate(docs, index, batch).collect() if r.kept}
    for _ in range(2):
        assert kept(first, "monday") == {1, 2}
    for _ in range(2):
        assert kept(second, "it's tuesday") == {5}
    assert kept(first, None) == set()


def test_documents_in_two_batches(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = {tuple(r) for r in exact_dedup.deduplicate(docs, exact_dedup.new_index(spark)).collect()}
    assert {tuple(r) for r in exact_dedup.deduplicated_documents(spark, str(tmp_path)).collect()} == want


def test_packed_ids_are_whole_and_in_order(spark, docs, texts):
    encode = byte_tokenizer(os.environ["TOKENIZER_DIR"])
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(docs, encode, job_dir(spark, "test"), length=256, open_windows=3).collect()
    pieces, windows = {}, {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == len(pieces.setdefault(row.doc_id, []))
        pieces[row.doc_id] += np.frombuffer(row.token_ids, dtype="<u4").tolist()
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    for spans in windows.values():
        ends = np.cumsum([0, *(length for _, length in sorted(spans))])
        assert [offset for offset, _ in sorted(spans)] == ends[:-1].tolist()
        assert ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 256


def test_shards_are_even_gapless_and_repeatable(spark, docs, texts):
    runs = []
    for _ in range(2):
        shards = sharding.shuffle_into_shards(docs.repartition(5), 4, job_dir(spark, "test"), bucket_bytes=2000)
        runs.append({(r.shard, r.slot): (r.doc_id, r.text) for r in shards.collect()})
    assert runs[0] == runs[1]
    assert sorted(runs[0].values(), key=lambda r: r[0]) == list(enumerate(texts))
    sizes = [sorted(slot for s, slot in runs[0] if s == shard) for shard in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_benchmark_items_are_found_with_replaced_words(spark, docs, texts):
    draw = random.Random(5)
    items = [(k, " ".join(draw.choices(WORDS, k=20))) for k in range(30)]
    planted = []
    for k, item in items[:20]:
        words = item.split()
        for place in draw.sample(range(20), k % 4):
            words[place] = "other"
        planted.append((1000 + k, f"before, {'; '.join(words).upper()} after", 1, "b"))
    table = spark.createDataFrame([*items, (98, "too short"), (99, None)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs.union(spark.createDataFrame(planted, SCHEMA)), table)
    assert {(r.doc_id, r.item_id, 20 - r.matched_words) for r in found.collect()} == {(1000 + k, k, k % 4) for k in range(20)}


def test_parts_of_benchmark_items_are_found(spark):
    draw = random.Random(6)
    long, other = (draw.sample(WORDS, 40) for _ in range(2))
    rest = " ".join(draw.choices(WORDS, k=300))
    texts = {
        1: f"{rest} {' '.join(long[:24])} {rest}",
        2: f"{rest} {' '.join([*long[:20], 'added', *long[20:]])}",
        3: f"{' '.join([*long[:11], *long[14:26], *long[27:]])} {rest}",
        4: f"{rest} {' '.join(long[:10])} {rest} {' '.join(other[20:30])}",
        5: "the Short item!",
        6: "short the item",
        7: " ".join(long[30:] + long[:10]),
    }
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(other)), (3, "short item"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 1), (5, 3)}
    assert (found[1, 1].longest_run, found[2, 1].matched_words, found[3, 1].matched_words) == (24, 40, 36)


def test_every_long_quotation_is_found(spark, docs, texts):
    """Against all pairs of runs of 13 words."""
    draw, runs = random.Random(7), lambda text: {tuple(w[k : k + 13]) for w in [re.findall(r"\w+", text.lower())] for k in range(len(w) - 12)}
    items = []
    for k in range(40):
        words = (draw.choice([t for t in texts[:60] if len(t.split()) > 30])).split()
        begin, size = draw.randrange(len(words) - 20), draw.randrange(8, 20)
        items.append((k, " ".join(draw.choices(WORDS, k=20) + words[begin : begin + size] + draw.choices(WORDS, k=20))))
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(d, k) for d, text in enumerate(texts) for k, item in items if runs(text or "") & runs(item)}
    assert want and {(r.doc_id, r.item_id) for r in found} == want


def test_languages_of_held_out_texts(spark, docs):
    draw = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "ñe", "ü"]}
    make = lambda s: " ".join("".join(draw.choices(s, k=3)) for _ in range(12))
    rows = [(make(s), lang) for lang, s in sounds.items() for _ in range(30)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [(k, make(s)) for k, s in enumerate(sounds.values())] + [(3, None), (4, ""), (5, "12 !?")]
    got = {r[0]: (r[1], r[2]) for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[k][0] for k in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language_id.identify(docs, model).count() == docs.count()


def test_quality_separates_marked_texts(spark, empty):
    draw = random.Random(2)
    good = [" ".join(draw.choices(WORDS, k=60)).capitalize() + "." for _ in range(80)]
    junk = ["BUY!! NOW!! " * draw.randrange(5, 40) for _ in range(80)]
    rows = spark.createDataFrame([*enumerate(good + junk), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(160)] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(rows, labels).collect()}
    assert len(got) == 162 and all(0 <= r.score <= 1 for r in got.values())
    held_out = [r for r in got.values() if r.held_out and r.doc_id < 160]
    assert held_out and all(r.predicted == int(r.doc_id < 80) for r in held_out)
    kept = {r.doc_id for r in quality.keep_good(rows, labels).collect()}
    assert kept == {k for k, r in got.items() if r.predicted}
    assert {r.score for r in quality.score_quality(rows, labels.limit(0)).collect()} == {1.0}
    assert quality.score_quality(empty, labels).count() == 0


def test_main_text_of_pages(spark):
    pages = [
        ("<nav><a>Home</a></nav><article><h1>T</h1><p>One &amp;\n two<p>x<b>y</b></article><footer>c</footer>", "T One & two xy"),
        ("<article><script>var t='</p>'</script><p>Kept</p><div class=comments><p>Nice words here</p></div></article>", "Kept"),
        (None, ""),
        ("", ""),
        ("<article><p>Open <b>end", "Open end"),
        ("<form><nav>Menu</nav><article><p>In a form</p></article><input></form>", "In a form"),
        ("<div class='page with-sidebar'><div class=sidebar><p>Not this</p></div><article><p>But this</p></article></div>", "But this"),
        ("<section class=comments><article><p>A comment, not the article</p></article></section>", ""),
        ("<aside><article><p>A teaser in the margin</p></article></aside><main><p>Text</p></main>", "Text"),
    ]
    table = spark.createDataFrame([(k, "u", page) for k, (page, _) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert got == {k: text for k, (_, text) in enumerate(pages)}


def test_words_and_links_decide_without_names():
    """A made-up page whose elements say nothing about their parts."""
    parts = ["The tide came in twice that day and took the old pier with it, plank after plank, until noon, when it turned."] * 3
    page = "<div><a href=/>Home</a></div><div><a href=/m>Map</a></div>" + "".join(f"<div>{p}</div>" for p in parts) + "<div>Imprint</div>"
    texts, features = html_text.text_blocks(page)
    kept = html_text.Tree.grow(*html_text.labelled_blocks()).predict(features)
    kept = [t for t, keep in zip(texts, kept) if keep]
    assert kept[:3] == parts and "Home" not in kept and "Map" not in kept


def test_stray_end_tags_take_no_time():
    begun = time.perf_counter()
    html_text.text_blocks("<div>" * 20_000 + "</section>" * 20_000 + "text")
    assert time.perf_counter() - begun < 5


def test_events_fold_into_final_messages(spark):
    # A made-up chat: a streamed answer, an edited question, and an answer written anew.
    log = [
        (1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 2, 1, "delta", None, "lo"),
        (1, 3, 2, "message", "user", "Lost"), (1, 4, 0, "edit", None, "Hi there"), (1, 5, 1, "regenerate", "assistant", None),
        (1, 6, 1, "delta", "assistant", "Good day"), (2, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    got = {tuple(r) for r in chat.fold_events(events).collect()}
    assert got == {(1, 0, "user", "Hi there"), (1, 1, "assistant", "Good day"), (2, 0, None, "")}


def test_rendered_texts_read_back(spark):
    # Made-up texts that hold the template's own control strings.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "", "a\n\nb", "<|newline|>"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate((role, t) for t in odd for role in ("user", "assistant", "x\ny<|"))]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    got = chat.read_back(chat.render(messages)).collect()
    assert {(r.message, r.role, r.text) for r in got} == {row[1:] for row in rows}
    assert all(r.learned == (r.text if r.role == "assistant" else "") for r in got)


def test_audit_finds_exactly_the_damage(spark):
    pages = [(k, f"u{k}", "x" * (k * 7 % 90)) for k in range(300)] + [(None, None, None)]
    records = archive_audit.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"), 20_000).cache()
    rows = sorted(tuple(r) for r in records.collect())
    for archive in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == archive]
        assert [r[1] for r in own] == np.cumsum([0, *(len(r[2]) for r in own)])[:-1].tolist()
    other = [(a, o, r + "!" if k == 7 else r) for k, (a, o, r) in enumerate(rows) if k not in (30, 200)] + [(99, 5, None)]
    replica = spark.createDataFrame(other, "archive int, record_offset long, record string")
    got = {(r.archive, r.record_offset): r.state for r in archive_audit.audit_replicas(records, replica, 500).collect()}
    assert got == {rows[7][:2]: "changed", rows[30][:2]: "missing", rows[200][:2]: "missing", (99, 5): "added"}
    assert archive_audit.audit_replicas(records, records, 500).count() == 0


def test_empty_tables_give_empty_results(spark, empty):
    encode = byte_tokenizer(os.environ["TOKENIZER_DIR"])
    items = spark.createDataFrame([], "item_id long, text string")
    model = language_id.train(spark.createDataFrame([], "text string, lang string"))
    for result in (
        near_duplicates(empty),
        exact_dedup.deduplicate(empty, exact_dedup.new_index(spark)),
        pack(empty, encode, job_dir(spark, uuid.uuid4().hex)),
        sharding.shuffle_into_shards(empty, 3, job_dir(spark, "test")),
        decontamination.find_benchmark_items(empty, items),
        language_id.identify(empty, model),
        chat.formatted_conversations(empty.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")),
    ):
        assert result.count() == 0


def test_pages_without_id_and_url_are_spread_over_archives(spark):
    pages = spark.createDataFrame([(None, None, f"<p>{k}</p>" * 50) for k in range(200)], "page_id long, url string, html string")
    sizes = archive_audit.warc_records(pages, 10_000).groupBy("archive").count().collect()
    assert len(sizes) > 5 and max(r["count"] for r in sizes) < 60
