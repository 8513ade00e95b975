"""Text operations against plain Python versions, round trips and held-out accuracy."""

import gzip
import hashlib
import itertools
import os
import random
import re
import time
import zipfile
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, documents

from runledger.llm import byte_bpe, contamination, lines, near_duplicates, quality_model, quality_rules, shards, web_archives
from runledger.llm.queries import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, vocabulary_path())


def test_common_lines(spark):
    shared = ["  An Éclair line that many documents hold, over forty. ", "short"]
    rows = [(i, "\n".join(["own %d" % i, *shared, shared[0].upper().replace("É", "É"), ""]), "s") for i in range(6)]
    rows += [(None, shared[0], "s"), (8, None, "s"), (9, "", "s"), (4, rows[4][1], "s")]
    got = lines.drop_common_lines(spark.createDataFrame(rows, SCHEMA), keep=["source"]).collect()
    assert len(got) == len(rows)
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\v\f\r"))
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    for row in got:
        text = next(t for i, t, _ in rows if i == row.doc_id) or ""
        kept = [x for x in text.split("\n") if row.doc_id is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.kept_text) == (text.count("\n") + 1, "\n".join(kept)) and row.document.source == "s"
        assert row.n_dropped == row.n_lines - len(kept) and row.kept_sha256 == sha(row.kept_text.encode())


def test_tokens_equal_the_library(spark, ranks):
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["\x1c \x85 a\xa0\xa0b", "  two\n\n  x's 12½ ٣٤ ===\t", "a" * 700 + "🙂🙂<|endoftext|>", "   x ​"]
    rows = documents() + [(100 + i, text, "s") for i, text in enumerate(odd)]
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = byte_bpe.encode(docs, ranks)
    ids = {r.doc_id: bytes(r.ids) for r in encoded.collect()}
    text = {i: t or "" for i, t, _ in rows}
    for i in text:
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in plain.encode_ordinary(text[i])), text[i][:50]
    assert all(bytes(r.data).decode() == text[r.doc_id] for r in byte_bpe.decode(encoded, ranks).collect())
    for r in byte_bpe.round_trip(docs, ranks).collect():
        assert (r.n_tokens * 4, r.ids_sha256, r.decoded_sha256) == (len(ids[r.doc_id]), sha(ids[r.doc_id]), sha(text[r.doc_id].encode()))


def test_long_words_take_little_time(ranks):
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    merger, words = byte_bpe._Merger(ranks), ["ab" * 2000, "x" * 4000]
    seconds = []
    for _ in range(3):
        began = time.process_time()
        found = merger.merged(words)
        seconds.append(time.process_time() - began)
    assert min(seconds) < 2  # half a second or so; joining all of a word's tokens in each round takes over 3
    assert all(found[word] == b"".join(n.to_bytes(4, "little") for n in plain.encode_ordinary(word)) for word in words)


def test_near_duplicates(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = documents()
    for i in range(200, 290):  # copies with few to many edits, of which only some are linked
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 4, 5, 6, 9])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        rows.append((i, " ".join(words), "s"))
    rows += [(300, "ab C d", "s"), (301, "AB c D", "s"), (302, "ab c", "s")]
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall(ascii_lower(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.link_near_duplicates(spark.createDataFrame([*rows, (None, rows[9][1], "s")], SCHEMA)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_leaks(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(6)] + [(7, None), (8, "too short"), (None, "x " * 9)]
    filler = lambda: " ".join(word() for _ in range(50))
    edited = items[1][1].split()
    for at in (3, 14, 26, 33):
        edited[at] = "other"
    rows = [(i, filler(), "s") for i in range(20)]
    rows += [(30, f"{filler()}\n{items[0][1].upper()}! {filler()}", "s"), (31, f"{filler()} {', '.join(edited)}", "s")]
    rows += [(32, " ".join(items[2][1].split()[:12]), "s"), (33, None, "s"), (34, "", "s")]
    rows += [(40 + i, f"{filler()} {items[3][1]}", "s") for i in range(30)]  # an item that is everywhere
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for at_once in (3, 100):
        got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(docs, benchmark, items_at_once=at_once).collect()}
        assert set(got) == {(30, 0), (31, 1)} | {(40 + i, 3) for i in range(30)}
        assert got[30, 0].similarity == 1 and (got[30, 0].first_word, got[30, 0].last_word) == (50, 89)
        assert got[31, 1].similarity == 0.9
    assert contamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_an_edited_copy_in_many_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(30)]
    edited = [*item[:14], "other", *item[15:]]
    rows = [(i, " ".join([word() for _ in range(50)] + (item if i == 0 else edited)), "s") for i in range(80)]
    rows += [(100, " ".join(word() for _ in range(80)), "s")]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for some in (rows, rows[1:]):  # beside a verbatim copy, and without any
        got = contamination.find_leaks(spark.createDataFrame(some, SCHEMA), benchmark).collect()
        assert sorted(r.doc_id for r in got) == [i for i, _, _ in some if i < 100]
        assert all(r.similarity == (1 if r.doc_id == 0 else 29 / 30) for r in got)


def test_leaks_of_short_items(spark):
    """A quarter of the words changed, so that no long run is left; the texts are made up."""
    words = [f"w{i}" for i in range(16)]
    edited = [f"other{i}" if i % 4 == 3 else w for i, w in enumerate(words)]
    spread = [w for i, w in enumerate(words) if i % 5 != 4 for w in ([w, "more"] if i % 5 == 1 else [w])]
    less = [f"other{i}" if i % 3 == 2 else w for i, w in enumerate(words)]
    items = [(1, " ".join(words)), (2, "Plain answer"), (3, "春の海は静かで、鳥は浜辺で眠っていた。"), (4, "?!"), (5, "ทะเลสงบในฤดูใบไม้ผลิ")]
    texts = [edited, spread, less, ["a", "plain", "answer."], ["plain", "old", "answer"], ["昨日、春の海はとても静かで鳥は浜で眠っていた。それから"]]
    rows = [(i, "so it was " * 9 + " ".join(text), "s") for i, text in enumerate([*texts, ["และทะเลสงบในฤดูใบไม้ผลิแล้ว"]])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (3, 2), (5, 3), (6, 5)}


def test_a_chance_match_beside_a_copy_hides_no_leak(spark):
    """16 of 20 words within 21, and two words on, one more of the item; the text is made up."""
    text = "w0 w1 w2 w3 a w4 w5 w6 b w7 w8 w9 c w10 w11 w12 d w13 w14 e w15 f w16"
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20)))], "item_id long, text string")
    (got,) = contamination.find_leaks(spark.createDataFrame([(1, text, "s")], SCHEMA), benchmark).collect()
    assert (got.similarity, got.first_word, got.last_word) == (16 / 21, 0, 20)


def test_quality_measures(spark):
    rows = documents() + [(90, "| Home | About | Log in |\n" * 3 + "A sentence of plain words, twice. " * 2, "s")]
    for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        text = next(t for i, t, _ in rows if i == r.doc_id) or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        filled = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
        assert r.doc_id != 90 or "Log in" not in r.clean_text


def test_prose_may_mention_boilerplate(spark):
    """Phrases inside words or in passing cost no line, while lines of page furniture go; all are made up."""
    prose = " ".join(f"Visitor{i} found page{i}, catalog in hand{i}." for i in range(12))
    mention = f"{prose} Later they had to log in again, as the privacy policy asked."
    furniture = [
        "© 2020 Example Inc. All rights reserved.",
        "Log in to comment",
        "Please enable JavaScript to view this page.",
        "By using this site you agree to our Terms of Service and Privacy Policy.",
    ]
    rows = [(1, prose, "s"), (2, mention, "s"), (3, "\n".join([furniture[0], mention, *furniture[1:]]), "s"), (4, "Dialog in", "s")]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.clean_text for i, r in got.items()} == {1: prose, 2: mention, 3: mention, 4: "Dialog in"}
    assert got[1].kept and got[2].kept and got[3].kept


def test_quality_model_on_texts_it_has_not_seen(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["the", "sea", "was", "calm,", "and", "gulls", "slept."]) + rng.choice("aeiou") for _ in range(80))
    junk = lambda: " ".join(rng.choice(["BUY", "NOW", "$$$", "###", "|"]) + rng.choice("!?*") for _ in range(80))
    rows = [(i, junk() if i % 5 == 0 else prose(), "s") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "s"), (601, "", "s")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs.where("doc_id < 300"), labels)
    scored = {r.document.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert len(scored) == 602 and all(0 <= score <= 1 for score in scored.values())
    assert all((scored[i] >= 0.7) == (i % 5 > 0) for i in range(300, 600))
    untaught = quality_model.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(docs, untaught).collect()} == {0.5}


def test_shards(spark):
    rows = documents(count=400) + [(None, "no id", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    records, slot_map = shards.assign_shards(docs, 4)
    got, loads, places = records.collect(), Counter(), defaultdict(list)
    assert sorted(r.text_crc32 for r in got) == sorted(zlib.crc32((t or "").encode()) for _, t, _ in rows)
    for r in got:
        loads[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) < 100
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    _, grown = shards.assign_shards(docs, 5, slot_map=slot_map)
    assert {r.version for r in grown.collect()} == {2} and grown.select("shard").distinct().count() == 5
    moved = grown.alias("g").join(slot_map.alias("m"), "virtual_slot").where("g.shard != m.shard AND g.bytes > 0").count()
    assert moved < 0.4 * grown.where("bytes > 0").count()  # a fifth has to move


def test_archives(spark, tmp_path, monkeypatch):
    page = "<p>ümlaut</p>" * 20
    rows = [(5, "http://a.example/ü b", page), (3, None, page), (4, "u", page), (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", None), (8, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    paths = web_archives.write_archives(pages, str(tmp_path / "out"))
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_length, r.payload_digest) for r in web_archives.read_archives(paths).collect())
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = "urn:page:3" if html == page and i != 3 else None
        expected.append((f"urn:page:{i}", "revisit" if first else "response", first, len(data), sha(data)))
    assert got == sorted(expected, key=str)
    assert all(zipfile.ZipFile(r.path).testzip() is None for r in paths.collect())
    monkeypatch.setattr(web_archives, "_SPLIT", 500)  # many ranges, which as many tasks read
    readers = web_archives.read_archives(web_archives.write_archives(pages, str(tmp_path / "small"))).select(F.spark_partition_id()).distinct()
    assert readers.count() > 3
    empty = web_archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archives.read_archives(empty).count() == 0


def test_zip64_directory(spark, tmp_path):
    """More members than a plain ZIP directory can count."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with zipfile.ZipFile(path := tmp_path / "many.zip", "w") as package:
        for i in range(66_000):
            package.writestr(f"{i}", b"")
        package.writestr("archive/a.warc", record * 2)
        package.writestr("archive/packed.warc", record, zipfile.ZIP_DEFLATED)
        package.writestr("archive/packed.warc.gz", gzip.compress(record) * 2, zipfile.ZIP_DEFLATED)
    got = web_archives.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [(r.record_id, bytes(r.payload)) for r in got] == [("urn:x", b"abc")] * 5


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_pipeline(spark, table):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    got = corpus_pipeline.run(spark, folder)
    assert 0 < got.count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
