"""Corpus operators against plain Python, on small made-up rows with nulls, blanks and repeats."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from civicflow.llm import ngram_join, repeated_spans
from civicflow.llm.cuckoo_index import CuckooIndex
from civicflow.llm.decontamination import byte_spans, find_leaks
from civicflow.llm.exact_dedup import exact_duplicates
from civicflow.llm.fuzzy_lexicon import FuzzyLexicon
from civicflow.llm.line_dedup import remove_repeated_lines
from civicflow.llm.mixing import mix_sources, share_budget
from civicflow.llm.ngram_join import drop_similar, ngram_components
from civicflow.llm.quality import score_quality
from civicflow.llm.repeated_spans import remove_repeats
from civicflow.llm.sharding import assign_shards, lookup_table
from civicflow.llm.suffix_sort import blind_trie_sort, common_prefix
from civicflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from civicflow.llm.web_archive import normalise_archives, read_archives, write_archives

SCHEMA = "doc_id long, text string, slot string, leaks string"
LONG = " ".join(f"w{i}" for i in range(300))
ROWS = [
    (1, LONG, "a", None),
    (2, LONG.replace("w150 ", "other "), "a", "x"),
    (3, LONG.upper(), None, None),
    (3, LONG.upper(), None, None),
    (4, None, "b", None),
    (5, "", "b", None),
    (6, " \n\t ", "b", None),
    (7, "One two", "b", None),
    (None, "one TWO", "b", None),
    (8, "prefix " + LONG[:900] + " é suffix", "b", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_all_pairs(docs):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [grams(t) for _, t, _, _ in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    expected = []
    for i, (doc, *_) in enumerate(ROWS):
        ids = [ROWS[j][0] for j in range(len(ROWS)) if group[j] == group[i] and ROWS[j][0] is not None]
        expected.append((doc, len(sets[i]), min(ids, default=None)))
    got = [tuple(r) for r in ngram_components(docs, "doc_id", "text", 3, 90).select("id", "n_shingles", "component_id").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_texts_of_one_template_are_compared_in_bounded_groups(spark, monkeypatch):
    # Made-up texts: 98 of 108 n-grams are everyone's, which is too few to link. Ten pairs are near copies.
    template = " ".join(f"t{i}" for i in range(100))
    own = [" ".join(f"own{i}x{j}" for j in range(10)) for i in range(200)]
    rows = [(i, f"{template} {own[i]}") for i in range(200)] + [(1000 + i, f"{template} {own[i]} more") for i in range(10)]
    compare = ngram_join._compare

    def bounded(percent):
        run = compare(percent)

        def check(table):
            assert table.num_rows <= 80, f"{table.num_rows} sets in one group"
            return run(table)

        return check

    monkeypatch.setattr(ngram_join, "PIECE_SHINGLES", 2000)
    monkeypatch.setattr(ngram_join, "_compare", bounded)
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 3, 90)
    assert {r["id"]: r["component_id"] for r in found.collect()} == {i: i % 1000 for i, _ in rows}


def test_one_of_each_group_stays(docs):
    kept = drop_similar(docs, "doc_id", "text", 3, 90)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 4, 5, 6, 7, 8]


def test_exact_duplicates(docs):
    rows = exact_duplicates(docs, "doc_id", "text").collect()
    assert len(rows) == len(ROWS)
    by_digest = {}
    for r in rows:
        by_digest.setdefault(bytes(r["digest"]), []).append(r)
    assert set(by_digest) == {hashlib.sha256((t or "").lower().encode()).digest() for _, t, _, _ in ROWS}
    for group in by_digest.values():
        ids = [r["id"] for r in group if r["id"] is not None]
        assert sum(r["kept"] for r in group) == 1
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(max(ids), len(group))}


def test_cuckoo_index_grows_and_deletes():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index = CuckooIndex(2)
    for i, key in enumerate(keys):
        index.put(key, i)
    assert index.size == 3000 and all(index.get(k) == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert {v for _, v in index.items()} == set(range(1, 3000, 2))


def test_repeated_spans_match_brute_force(docs):
    length = 400
    texts = [(t or "").encode() for _, t, _, _ in ROWS]
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    expected = []
    for (doc, *_), t in zip(ROWS, texts, strict=True):
        gone = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for j, b in enumerate(t) if j not in gone)
        expected.append((doc, len(t), len(gone), hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(docs, "doc_id", "text", length).select("id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert any(n for _, _, n, _ in expected)


def test_a_passage_in_many_texts_is_never_sorted_at_once(spark, monkeypatch):
    # Made-up texts: 60 hold one passage between words of their own, three hold a longer part of it.
    length = 100
    own = lambda i: " ".join(hashlib.md5(b"%d-%d" % (i, j)).hexdigest() for j in range(5))
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{own(i)} {passage} {own(i + 1000)}" for i in range(60)]
    texts += [f"{own(7)[-50:]} {passage} {own(i + 2000)}" for i in range(3)]
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    expected = {}
    for doc, t in enumerate(texts):
        gone = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        kept = "".join(c for j, c in enumerate(t) if j not in gone)
        expected[doc] = (len(gone), 1, hashlib.sha256(kept.encode()).hexdigest())
    spans = repeated_spans._spans

    def bounded(length):
        run = spans(length)

        def check(batches):
            batches = list(batches)
            keys = [k for b in batches for k in b.column("key").to_pylist()]
            assert all(keys.count(k) <= 20 for k in set(keys)), "one anchor has too many contexts in a task"
            return run(iter(batches))

        return check

    monkeypatch.setattr(repeated_spans, "CONTEXTS_AT_ONCE", 20)
    monkeypatch.setattr(repeated_spans, "_spans", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r["id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(docs, "doc_id", "text", length).collect()}
    assert got == expected


def test_blind_trie_orders_like_sorted():
    strings = [b"abcabc", b"abc", b"", b"abd", b"abcabc", b"b", b"abca", b"\x00", b"abc\x00"]
    order, common = blind_trie_sort(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert common[1:] == [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)]


def test_leaks_and_offsets(spark, docs):
    items = spark.createDataFrame([(1, "W10, w11; w12!"), (2, "nowhere to be found"), (3, None), (4, "One... Two")], "item_id int, text string")
    found, name = find_leaks(docs, "text", items, "item_id", "text", window=3)
    assert name == "leaks_" and found.count() == len(ROWS)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[1][name]["n_hit"] == 3 and rows[1][name]["items"] == ["1"] and rows[7][name]["items"] == ["4"]
    span = rows[1][name]["spans"][0]
    assert LONG[span["start"] : span["end"]] == "w10 w11 w12"
    assert rows[4][name]["n_words"] == 0 and byte_spans(b"\xc3\xa9-b", [(1, 2)]) == [(3, 4)]


def test_repeated_lines_keep_one_copy(spark):
    block = "".join(f"line {i} of a shared block\n" for i in range(40))
    rows = [(1, "own start\n" + block), (2, block + "own end"), (3, None), (4, ""), (5, "one line")]
    out = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").withColumnRenamed("id", "doc_id").collect()}
    assert out[1]["text"] == rows[0][1] and out[1]["n_removed"] == 0
    assert out[2]["n_removed"] > 30 and out[2]["text"].endswith("own end")
    assert out[2]["n_removed"] + len(out[2]["text"].splitlines()) == 41
    assert (out[3]["text"], out[4]["text"], out[5]["text"]) == (None, "", "one line")


def test_short_repeated_blocks_go_whole(spark):
    rows = []
    for n in range(2, 11):
        block = "".join(f"line {i} of the block of {n}\n" for i in range(n))
        rows += [(n, f"start {n}\n{block}end {n}"), (100 + n, f"other start {n}\n{block}other end {n}\n")]
    rows += [(200, "other start 2\nline 3 of the block of 9\nline 4 of the block of 9"), (201, "-\n-\n-\n-\nlast"), (None, "-\n-\nlast")]
    out = {r["id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "doc_id", "text").collect()}
    for n in range(2, 11):
        assert (out[n]["text"], out[n]["n_removed"]) == (rows[2 * n - 4][1], 0)
        assert (out[100 + n]["text"], out[100 + n]["n_removed"]) == (f"other start {n}\nother end {n}\n", n)
    assert out[200]["text"] == "other start 2\n" and out[200]["n_lines"] == 3
    assert out[201]["text"] == "-\n-\nlast" and out[None]["text"] == ""


def test_repeated_lines_against_a_plain_walk(spark):
    """Made-up texts of few different lines, so that blocks repeat, overlap and touch in many ways."""
    draw = random.Random(5)
    rows = [(i, "".join(f"line {draw.randrange(12)}\n" for _ in range(draw.randrange(9))) + draw.choice(["", "line 3", "é"])) for i in range(150)]
    rows += [(i, t) for i, t in rows[:20]] + [(200 + i, t) for i, t in rows[:20]] + [(None, rows[3][1]), (400, None)]
    first, expected = {}, {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        lines = (text or "").splitlines(keepends=True)
        gone = set()
        for at in range(len(lines) - 1):
            place = first.setdefault((lines[at], lines[at + 1].rstrip("\n")), (i, text, at))
            if place != (i, text, at):
                gone |= {at, at + 1} - ({place[2], place[2] + 1} if place[:2] == (i, text) else set())
        expected[i, text] = ("".join(x for n, x in enumerate(lines) if n not in gone), len(lines), len(gone)) if text is not None else (None, 0, 0)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    before = {i: t for i, t in rows}
    out = remove_repeated_lines(table, "doc_id", "text").collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r["text"], r["n_lines"], r["n_removed"]) == expected[r["id"], before[r["id"]]]


def test_sharding_is_even_and_stable(docs):
    table = lookup_table(["a", "b", "c"], 101)
    assert sorted(table.count(i) for i in range(3)) == [33, 34, 34]
    fewer = lookup_table(["a", "b"], 101)
    assert sum(x != y for x, y in zip(table, fewer, strict=True) if x < 2) < 35
    placed = assign_shards(docs, ["doc_id"], ["a", "b", "c"], 101)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == len(ROWS)
    assert placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        lookup_table(["a"], 100)


def test_budget_goes_to_siblings_first():
    supplies = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert share_budget(supplies, {}, 100) == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "z"): 50.0}
    assert share_budget(supplies, {}, 999) == supplies
    assert share_budget({}, {}, 10) == {}


def test_mixing_repeats_scarce_sources(docs):
    mixed, epoch = mix_sources(docs, [F.col("slot")], ["doc_id"], "text", {("a",): 3.0}, share=1.0, max_epochs=2)
    assert set(mixed.columns) == {*docs.columns, epoch}
    assert mixed.where(f"{epoch} = 1").where("slot = 'a'").count() > 0


def test_misspelled_terms_match_once_edited():
    lexicon = FuzzyLexicon({"rotten": 2.0, "bad": 1.0}, {"grim": 3.0})
    for word in ("rottten", "roten", "rotton", "xrotten", "rotte"):
        assert lexicon.misspelled(word) == "rotten", word
    assert lexicon.misspelled("rotn") is None and lexicon.weight("bat") == lexicon.misspelling_weight("bat") == 0
    assert lexicon.weight("grimly") == 3.0 and lexicon.misspelling_weight("roten") == pytest.approx(1.2)


def test_toxicity_and_quality_learn(spark):
    # Made-up texts: "zorgle" stands for an abusive word, shouting for low quality.
    own = [" ".join(hashlib.md5(b"%d-%d" % (i, j)).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for j in range(4)) for i in range(200)]
    rows = [(i, f"calm words {own[i]} here and there " + ("zorgle" if i % 8 == 0 else "fine")) for i in range(200)]
    rows += [(900, None), (901, ""), (902, 'he said "zorgle" once'), (903, "such a zorgel thing, zorgle"), (904, "SHOUT!! " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "id long, label int")
    scored, name = score_toxicity(docs, "text", fit_toxicity(docs, "doc_id", "text", labels))
    score = {r["doc_id"]: r[name] for r in scored.collect()}
    assert all((score[i] >= 0.5) == (i % 8 == 0) for i in range(200))
    assert score[900] == score[901] < 0.5 and score[902] < 0.5 < score[903]
    quality = score_quality(docs, "doc_id", "text", labels)
    assert quality.where("score between 0 and 1").count() == len(rows)


def test_misspelled_terms_weigh_less_the_more_words_resemble_them():
    # Made-up terms.
    lexicon = FuzzyLexicon({"zorgle": 6.0, "blimfy": 6.0}, {"krax": 5.0}, frozenset(["zorple", "torgle"]))
    assert [lexicon.weight(w) for w in ("zorgle", "kraxes", "zorgla", "fine")] == [6.0, 5.0, 0.0, 0.0]
    assert lexicon.misspelling_weight("blimfi") == pytest.approx(3.6)
    assert lexicon.misspelling_weight("zorgla") == pytest.approx(1.2)
    assert lexicon.misspelling_weight("zorple") == lexicon.misspelling_weight("fine") == 0
    model = ToxicityModel(lexicon, -2.0)
    assert model.score("you blimfi") > 0.5 > model.score("you zorgla") > model.score("you zorple")
    assert model.score("zorgla zorgli zorglu") == model.score("zorgla")


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/\r\nX: y", None), (4, "http://d/", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\n")]
    write_archives(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html", f"{scratch}/s")
    index = normalise_archives(spark, f"{scratch}/s", f"{scratch}/r")
    rows = {r["record_id"]: r for r in read_archives(index).collect()}
    assert len(rows) == 5
    assert bytes(rows["<urn:page:1>"]["payload"]).decode() == pages[0][2] and bytes(rows["<urn:page:5>"]["payload"]).decode() == pages[4][2]
    assert (rows["<urn:page:2>"]["record_type"], rows["<urn:page:2>"]["refers_to"]) == ("revisit", "<urn:page:1>")
    assert rows["<urn:page:2>"]["payload_digest"] == rows["<urn:page:1>"]["payload_digest"]
    assert rows["<urn:page:4>"]["refers_to"] == "<urn:page:3>" and rows["<urn:page:3>"]["payload_bytes"] == 0


def test_empty_tables(empty):
    assert ngram_components(empty, "doc_id", "text").count() == 0
    assert exact_duplicates(empty, "doc_id", "text").count() == 0
    assert remove_repeats(empty, "doc_id", "text").count() == 0
    assert remove_repeated_lines(empty, "doc_id", "text").count() == 0
    assert drop_similar(empty, "doc_id", "text").count() == 0
    assert mix_sources(empty, [F.col("slot")], ["doc_id"], "text", {}, share=0.5)[0].count() == 0
    assert assign_shards(empty, ["doc_id"], ["a"], 101).count() == 0
