"""The corpus operators against brute-force versions and round trips, on small tables made here."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachwise.llm import decontamination, language_id, near_duplicates, packing, quality_classifier, quality_rules, quotations, token_store, url_filter, warc
from reachwise.llm.tokens import PieceEncoder, tokenizer_json
from reachwise.workspace import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, row string, kept string, rules string, label string"


def prose(seed: int, n: int, stock: int = 3000) -> list[str]:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def table(spark, texts, first: int = 1):
    """Documents with odd extra columns whose names the operators use themselves."""
    rows = [(first + i, text, "en", f"s{i % 3}", "r", "k", "u", "l") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 120, 9)]
    far = " ".join(base[:60] + prose(2, 60))
    odd = [None, "", " \n\t", "one", "one", "Four words are here", "a b c d e", "A B C D E", "x" * 5000, " ".join(prose(3, 20_000))]
    return [" ".join(base), " ".join(base).upper(), *near, far, *odd, *(" ".join(prose(s, 50)) for s in range(10, 30))]


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_brute_force(spark, texts):
    got = {row["doc_id"]: row for row in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    sets = {i + 1: shingles(text) for i, text in enumerate(texts)}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    assert {i: (row["n_shingles"], row["component_id"], row["kept"]) for i, row in got.items()} == {i: (len(sets[i]), c, i == c) for i, c in component.items()}


def test_one_row_of_each_group_stays_with_all_columns(spark, texts):
    docs = table(spark, texts)
    twice = docs.unionByName(docs)
    left = near_duplicates.without_near_duplicates(twice)
    assert left.columns == docs.columns
    kept = [row["doc_id"] for row in near_duplicates.near_duplicates(docs).where("kept").collect()]
    assert sorted(row["doc_id"] for row in left.collect()) == sorted(kept)


def test_only_rows_that_may_be_among_the_keys_are_joined_with_them(spark, texts):
    docs = table(spark, texts * 20).unionByName(table(spark, [None, "no id"]).withColumn("doc_id", F.lit(None).cast("bigint")))
    keys = docs.where("doc_id % 9 = 0 OR doc_id IS NULL").select("doc_id", F.xxhash64("text").alias("text_id"))
    possible, others = near_duplicates._parted(docs, keys)
    wanted, found = keys.count(), possible.count()
    assert possible.columns == others.columns == docs.columns
    assert wanted <= found <= wanted + 2 and found + others.count() == docs.count()
    assert possible.where("doc_id % 9 = 0 OR doc_id IS NULL").count() == wanted
    assert near_duplicates._among(docs, keys, "left_semi").count() == wanted
    assert near_duplicates._among(docs, keys, "left_anti").count() == docs.count() - wanted


def rule_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_match_brute_force(spark, texts):
    more = [*texts, "a b c d e f\na b c d e f\nq", "z " * 40, "#1 *2* <b>é</b>\n\n \n"]
    got = quality_rules.rule_counts(table(spark, more)).select("doc_id", "rules.*").collect()
    assert {row["doc_id"]: tuple(row)[1:6] for row in got} == {i + 1: rule_counts(text) for i, text in enumerate(more)}


def test_a_host_that_mostly_fails_loses_its_good_documents(spark):
    good, bad = " ".join(prose(4, 60)), "too short"
    rows = [(i, bad if i % 10 else good, "en", "bad", *"rkul") for i in range(100)] + [(100 + i, good, "en", "good", *"rkul") for i in range(200)] + [(500, good, "en", None, *"rkul")]
    left = quality_rules.passing_documents(spark.createDataFrame(rows, DOCS))
    assert sorted(row["doc_id"] for row in left.collect()) == [*range(100, 300), 500]
    assert left.columns == [c.split()[0] for c in DOCS.split(", ")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_keeps_every_id_and_pads_nothing(spark, texts, name):
    definition = tokenizer_json(name)
    tokenizer = Tokenizer.from_str(definition)
    texts = [*texts, "It's  two blanks,\n\n\nlines.\r\n\tTab", "ΟΔΟΣ Σ. İx", "a\x01b \x1c c", "end. ", "\nnew. Line,\n", "a <|endoftext|> b<|startoftext|>."]
    want = {i + 1: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}
    got, windows = collections.defaultdict(dict), collections.defaultdict(dict)
    for row in packing.pack(table(spark, texts), definition, 256).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] and row["doc_tokens"] == len(want[row["doc_id"]])
        got[row["doc_id"]][row["start"]] = ids
        windows[row["sequence_id"]][row["offset"]] = row["length"]
    assert {i: [x for _, part in sorted(parts.items()) for x in part] for i, parts in got.items()} == want
    for window in windows.values():
        filled = sum(window.values())
        assert filled <= 256 and filled & (filled - 1) == 0
        assert sorted(window) == [sum(n for at, n in window.items() if at < offset) for offset in sorted(window)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("slots", [16, 1 << 16])
def test_pieces_have_the_ids_of_whole_texts(name, slots):
    rng, definition = random.Random(slots), tokenizer_json(name)
    stock = ["a", "The", "don't", "'s", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", ",", "...", "é", "\xa0", "\u2003", "\u3000", "、", "?!", "12", "x" * 30, "<|endoftext|>", "\x01", "\x1c", "\u0301", "Σ", "😀", "日本", "\x85", "’"]
    texts = ["".join(rng.choices(stock, k=rng.randrange(25))) for _ in range(4000)]
    encoder, tokenizer = PieceEncoder(definition, slots), Tokenizer.from_str(definition)
    for at in range(0, len(texts), 800):
        some = texts[at : at + 800]
        ids, bounds = encoder.encode(pa.array(some), end=7)
        want = [[*found.ids, 7] for found in tokenizer.encode_batch(some, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def test_token_store_round_trip(spark, texts):
    definition, path = tokenizer_json("byte_bpe_50k.json"), new_folder(spark, "store")
    token_store.write_store(table(spark, texts).repartition(3), definition, path, vocabulary=50257)
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, (i, text) in zip(token_store.read_store(spark, path).orderBy("start").collect(), enumerate(texts, 1), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (i, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row["n_tokens"]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [0, 5, 5, 900_000], list(range(0, 9000, 7))])
def test_elias_fano_selects_every_value(values):
    packed = token_store.EliasFano.encode(np.array(values, np.int64))
    assert packed.decode().tolist() == values == [packed.select(i) for i in range(len(values))]


def test_warc_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/\r\nX: y", "<p>é</p>"), (4, "http://c/", ""), (None, "http://d/", "only"), (5, "http://e/", "x" * 300_000)]
    folder = new_folder(spark, "warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = {row["page_id"]: row for row in warc.read_records(index, folder).collect()}
    assert {i: (row["record_type"], row["refers_to"]) for i, row in got.items()} == {1: ("revisit", 3), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None), None: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert bytes(got[i]["payload"]) == (payload if got[i]["record_type"] == "response" else b"")
    assert [row["page_id"] for row in warc.read_records(index.where("page_id = 4"), folder).collect()] == [4]


def test_archives_are_read_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK", 2_000)
    pages = spark.range(60).selectExpr("id AS page_id", "'http://a/' AS url", "sha2(string(id), 512) AS html")
    folder = new_folder(spark, "warc")
    index = warc.write_archives(pages, folder)
    read = warc.read_records(index, folder)
    assert read.rdd.getNumPartitions() == 1 + sum(row["length"] for row in index.collect()) // 2_000 > 5
    assert sorted(row["page_id"] for row in read.collect()) == list(range(60))


def test_url_rules(spark):
    urls = ["HTTP://A.Example.ORG/en/12?x", "http://example.org/es/1", "http://x.com/de/", "http://notorg/", "http://org/", "no scheme", None, "http://y.net/a#b", "http://org"]
    rows = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), url_filter.PAGE_RULES).orderBy("page_id").collect()
    assert [row["rule"] for row in rows] == ["example.org/en/1", "example.org/es/", "com/de/", None, "org/", None, None, None, None]
    assert (rows[0]["host"], rows[0]["path"], rows[5]["host"], rows[6]["path"], rows[7]["path"]) == ("a.example.org", "/en/12", "", "", "/a")
    assert [row["verdict"] for row in rows[:5:2]] == ["block", "block", "allow"] and {row["verdict"] for row in rows} == {"allow", "block"}


def test_trees_judge_urls_without_a_rule(spark):
    # Made-up URLs: long numbers and many parameters mark what is blocked; one in fifty labelled ones is, and one is repeated often.
    draw = random.Random(5)
    good = lambda host: f"https://{host}/{draw.choice(['news', 'about', 'guide'])}/{draw.choice(['tea', 'rivers', 'maps'])}-{draw.randrange(90)}"
    bad = lambda host: f"http://{host}/{draw.randrange(10**12, 10**13)}?" + "&".join(f"{c}={draw.randrange(10**6)}" for c in "abcd")
    labelled = [good("fine.net") for _ in range(1_500)] + ["https://fine.net/"] * 1_000 + [bad("junk.net") for _ in range(50)]
    unknown = [(good("else.net"), "allow") for _ in range(100)] + [(bad("else.net"), "block") for _ in range(100)]
    urls = spark.createDataFrame(list(enumerate([*(url for url, _ in unknown), *labelled])), "page_id bigint, url string")
    found = url_filter.judged_urls(urls, {"fine.net/": "allow", "junk.net/": "block"}, url_filter.UrlSettings(sample=400, trees=5))
    got = {row["page_id"]: row["verdict"] for row in found.where("rule IS NULL").collect()}
    assert sum(got[i] == verdict for i, (_, verdict) in enumerate(unknown)) >= 190


def test_quotations_order_a_conversation(spark):
    # Made-up mail: each message quotes the ones before it.
    mail = [("t", "a", 1, "First question"), ("t", "b", 2, "> first  QUESTION\nAn answer\nin two lines"), ("t", "c", 3, "> > First question\n> An answer\n> in two lines\nThanks"), ("t", "d", 4, "Other"), ("t", "e", 5, "> Not there\nHm"), (None, None, None, None), ("t", "f", 6, "Thanks")]
    found = quotations.link_quotations(spark.createDataFrame(mail, "thread string, message_id string, sent bigint, text string"))
    assert {row["message_id"]: tuple(row)[2:] for row in found.collect()} == {
        "a": (None, "a", 0, "First question"), "b": ("a", "a", 1, "An answer\nin two lines"), "c": ("b", "a", 2, "Thanks"),
        "d": (None, "d", 0, "Other"), "e": (None, "e", 0, "Hm"), None: (None, None, 0, ""), "f": (None, "f", 0, "Thanks"),
    }


def test_quotations_of_parts_and_of_repeated_messages(spark):
    # Made-up mail: trimmed, interleaved and attributed quotes, and an answer given twice.
    mail = [
        ("a", 1, "Shall we meet? I am free on Monday.\nBring the plans.\n\nRegards"), ("b", 2, "> I am free on Monday.\nyes"), ("c", 3, "Ann wrote:\n> yes\nWhere?"),
        ("d", 4, "> Ann wrote:\n> > yes\n> Where?\nHere.\n\nRegards"), ("e", 5, "> Shall we meet?\nGladly.\n> Bring the\n> plans.\nWhich ones?\n> Regards\nBye"),
        ("f", 6, "> Gladly.\n> > Bring the plans.\n> Which ones?\nyes"), ("g", 7, "> yes\nFine"), ("h", 8, "> Which ones?\nAll"),
    ]
    found = quotations.link_quotations(spark.createDataFrame([("t", *row) for row in mail], "thread string, message_id string, sent bigint, text string"))
    assert {row["message_id"]: (row["parent_id"], row["depth"]) for row in found.collect()} == {
        "a": (None, 0), "b": ("a", 1), "c": ("b", 2), "d": ("c", 3), "e": ("a", 1), "f": ("e", 2), "g": ("f", 3), "h": ("e", 2),
    }
    assert {row["own_text"] for row in found.where("message_id IN ('c', 'd')").collect()} == {"Where?", "Here.\n\nRegards"}


def test_only_a_line_right_before_a_quote_introduces_it(spark):
    # Made-up mail: colons that introduce a quote, and others.
    mail = [("a", 1, "Bring these:\ntea\nmilk"), ("b", 2, "Hello\nAnn wrote:\n\n> Bring these:\n> tea\n> milk\nTwo things:\nsugar"), ("c", 3, "Note:")]
    found = quotations.link_quotations(spark.createDataFrame([("t", *row) for row in mail], "thread string, message_id string, sent bigint, text string"))
    assert {row["message_id"]: (row["parent_id"], row["own_text"]) for row in found.collect()} == {
        "a": (None, "Bring these:\ntea\nmilk"), "b": ("a", "Hello\nTwo things:\nsugar"), "c": (None, "Note:"),
    }


def test_benchmark_passages_are_found_exact_and_reworded(spark):
    passages = [" ".join(prose(100 + i, 30, 50_000)) for i in range(12)]
    reworded = passages[3].split()
    reworded[::5] = ["other"] * len(reworded[::5])
    clean = [" ".join(prose(200 + i, 300, 50_000)) for i in range(20)]
    docs = [*clean, f"{clean[0]} {passages[1].upper()}! {clean[1]}", f"{clean[2]}\n{' '.join(reworded)}", None, ""]
    benchmark = spark.createDataFrame(list(enumerate([*passages, None, ""])), "item_id bigint, text string")
    found = decontamination.benchmark_passages(table(spark, docs), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(21, 1), (22, 3)]
    assert decontamination.clean_documents(table(spark, docs), benchmark).count() == 22


def test_repeated_rows_are_found_repeatedly_and_rows_without_an_id_removed(spark):
    passage = " ".join(prose(100, 30, 50_000))
    docs = spark.createDataFrame([(1, passage)] * 4 + [(None, passage)] * 2 + [(None, "clean"), (2, "clean")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    for parts in (1, 4):
        assert decontamination.benchmark_passages(docs.repartition(parts), benchmark).count() == 6
        assert [row["text"] for row in decontamination.clean_documents(docs.repartition(parts), benchmark).collect()] == ["clean"] * 2


def test_long_passages_and_passages_of_many_documents_are_found(spark):
    long = [" ".join(prose(300 + i, 900, 50_000)) for i in range(4)]
    reworded = " ".join("other" if i % 6 == 5 else word for i, word in enumerate(long[3].split()))
    common = " ".join(prose(400, 15, 50_000))
    around = [prose(500 + i, 80, 1_000_000) for i in range(900)]
    docs = [" ".join([*words[: 20 + i % 40], common, *words[20 + i % 40 :]] if i % 3 == 0 else words) for i, words in enumerate(around)]
    docs += [f"{docs[1]} {text} {docs[2]}" for text in (*long[:3], reworded)]
    benchmark = spark.createDataFrame(list(enumerate([*long, common])), "item_id bigint, text string")
    found = decontamination.benchmark_passages(table(spark, docs), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [*((i + 1, 4) for i in range(0, 900, 3)), (901, 0), (902, 1), (903, 2), (904, 3)]


def test_passages_without_a_word_are_found_nowhere(spark):
    passage = " ".join(prose(100, 30, 50_000))
    benchmark = spark.createDataFrame([(1, "?", "a"), (2, "\n", None), (3, " \t- ", ""), (4, passage, "?")], "item_id bigint, text string, answer string").repartition(4, "item_id")
    docs = table(spark, [f"? \n {passage}", "?", "\n"])
    assert [tuple(row) for row in decontamination.benchmark_passages(docs, benchmark).select("doc_id", "item_id").collect()] == [(1, 4)]
    assert decontamination.benchmark_passages(docs, benchmark.where("item_id < 4")).count() == 0


def test_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: row[j - 1] + 1 if x == b[j - 1] else max(left, row[j]), initial=0))
        assert decontamination.common_subsequence(a, b) == row[-1]


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    language = language_id.documents_language(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert language.where("lang = lang_pred").count() >= 0.97 * language.count()
    quality = quality_classifier.documents_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert quality.where("quality = predicted").count() >= 0.97 * quality.count()


def test_empty_tables(spark):
    docs = table(spark, []).limit(0)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    folder, store = new_folder(spark, "warc"), new_folder(spark, "store")
    token_store.write_store(docs, tokenizer_json("byte_bpe_50k.json"), store, 50257)
    results = [
        near_duplicates.near_duplicates(docs), near_duplicates.without_near_duplicates(docs), quality_rules.passing_documents(docs), packing.pack(docs, tokenizer_json("word_bpe_49k.json")),
        token_store.read_store(spark, store), warc.read_records(warc.write_archives(pages, folder), folder), url_filter.judged_urls(pages, url_filter.PAGE_RULES),
        quotations.link_quotations(spark.createDataFrame([], "thread string, message_id string, sent bigint, text string")),
        decontamination.clean_documents(docs, benchmark), quality_classifier.good_documents(docs, labels), docs.select(language_id.language_of(language_id.fit_languages(docs))("text")),
    ]
    assert [result.count() for result in results] == [0] * len(results)
