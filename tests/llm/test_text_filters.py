"""Secret scans, benchmark overlap, languages, quality rules and URL lists over small made-up rows."""

import re

import pytest

from farebox.llm import decontaminate, language, quality, secret_scan, urls

WORDS = [f"w{i}" for i in range(60)]


def spans_of(spark, *texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    found = secret_spans = secret_scan.secret_spans(docs, "found")
    assert secret_spans.columns == ["doc_id", "text", "known", "found"]
    rows = found.select("doc_id", secret_scan.span_list(found["found"]).alias("s")).collect()
    return [r["s"] for r in sorted(rows)]


def test_secret_spans(spark):
    # All credentials here are invented for the test.
    random = "q7Zk2LmX9vB4tRw8YcN1sHd6"
    got = spans_of(
        spark, None, "", 'é PassWord = "abcdefgh" token:short', "AKIA" + "A1" * 6, "x" + "0a" * 16, f"see {random} here",
        "an/ordinary/path/to/some/page/of/text", "SAMPLE" + random, "a" * 50_000, "secret=api_key:abcdefgh")
    assert got == ["", "", "assign:2:22", "access:0:16", "hex:1:33", "random_base64:4:28", "", "", "hex:0:50000", ""]


def test_redaction_keeps_every_document_and_the_text_around(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefgh1 b secret: 0123456789 c"), (2, None), (2, "clean")], "doc_id long, text string")
    got = sorted((r["text"] or "") for r in secret_scan.redact_secrets(docs).collect())
    assert got == ["", "a [REDACTED] b [REDACTED] c", "clean"]


def plain_overlap(text, items):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = find(text), set(), set()
    for name, item in items:
        item = find(item)
        size = min(13, len(item))
        for a in range(len(item) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == item[a:a + size]:
                    hit |= set(range(b, b + size))
                    names.add(name)
    return len(words), len(hit), sorted(names - {None})


def test_benchmark_overlap_matches_a_plain_search(spark, monkeypatch):
    items = [("10", " ".join(WORDS[:20])), ("9", "Short, item"), ("9", "Short, item"), ("1", None), ("2", "!"),
             (None, " ".join(WORDS[30:43])), ("3", "solo"), ("4", " ".join(["a"] * 15))]
    texts = [None, "", "short ITEM", " ".join(WORDS), " ".join(WORDS[:12]), " ".join(WORDS[5:19]) + " short. item é",
             "x " * 300 + "solo", " ".join(["a"] * 40), "Solo solo"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = [plain_overlap(t, items) for t in texts]
    for block in (1 << 20, 60):       # all items at once, and a few at a time
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = decontaminate.find_overlap(docs, bench, "f").orderBy("doc_id").collect()
        assert [(r["f"]["n_words"], r["f"]["n_hit"], r["f"]["items"]) for r in rows] == expected
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 6]   # one word in 301 is too few
    assert decontaminate.drop_contaminated(docs.limit(0), bench.limit(0)).count() == 0


def test_languages_are_learned_and_applied_to_whole_texts(spark):
    made = {"xa": "bada kulo mini bada ruku ", "xb": "strint wegg plosch ndre "}
    rows = [(i, made[lang] * (1 + i % 5), lang) for i in range(120) for lang in made]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, weights = language.learn(docs)
    assert languages == ["xa", "xb"]
    odd = [("a", made["xb"] * 400), ("b", None), ("c", "12 !?"), ("d", ""), ("e", made["xa"][:9])]
    found = spark.createDataFrame(odd, "k string, text string")
    got = {r["k"]: r["p"] for r in found.select("k", language.predict(found["text"], languages, weights).alias("p")).collect()}
    assert [got[k]["lang"] for k in "abcde"] == ["xb", "und", "und", "und", "xa"]
    assert all(0 <= p["score"] <= 1 for p in got.values()) and got["a"]["score"] > 0.8


def test_language_filter_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "77", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.keep_known_languages(docs).collect()] == [1]


def test_languages_of_held_out_documents(spark, tables_dir):
    found = language.document_languages(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found) > 0


def test_text_statistics(spark):
    window = "a b c d e"
    texts = [None, " \t\n", "one", f"{window} x {window} b c d e", "é# $\n\nsame\nsame \nsame", "w " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.text_statistics(docs, ["doc_id"]).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (1, 3, 0, 0, 0), (15, 15, 0, 0, 10), (5, 15, 2, 1, 0), (30, 30, 0, 0, 30)]


def test_outliers_are_rejected_and_their_neighbours_kept(spark):
    plain = [(i, " ".join(f"{w}{i % 7}" for w in WORDS[:40 + i % 9]), "en", None) for i in range(80)]
    noisy = [(100, " ".join(f"{w}###$$$" for w in WORDS), "en", None), (101, "too short", "en", "s"), (102, None, None, None)]
    docs = spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")
    rows = quality.judge_quality(docs, ["doc_id"]).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {100, 101, 102}
    assert len(rows) == 83 and not [r for r in rows if r["doc_id"] == 100][0]["base_failed"]


def test_outliers_of_small_sources_and_languages_are_rejected(spark):
    text = lambda i, sign="": " ".join(f"{w}{i % 7}{sign}" for w in WORDS[:40 + i % 9])
    plain = [(i, text(i), "en", f"s{i % 20}") for i in range(80)] + [(90, text(1), "fr", "s1")]
    noisy = [(100, text(2, "###$$$"), "en", "s1"), (101, text(3, "###$$$"), "fr", "s2"), (102, text(4, "###$$$"), None, None)]
    columns = "doc_id long, text string, lang string, source string"
    rows = quality.judge_quality(spark.createDataFrame(plain + noisy, columns), ["doc_id"]).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {100, 101, 102}
    assert len(rows) == 84 and not any(r["distance"] is None or r["base_failed"] for r in rows)
    alone = quality.judge_quality(spark.createDataFrame(plain[:1], columns), ["doc_id"]).collect()
    assert [r["kept"] for r in alone] == [True]


def test_url_rules(spark, monkeypatch):
    rules = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("org", "", "allow"),
             ("org", "", "block")]
    pages = {"http://example.net/en/1": ("example.net/en/", "allow"), "x://a.b.EXAMPLE.net/en/": ("example.net/en/", "allow"),
             "http://notexample.net/en/": ("net/", "block"), "http://a.example.net/x?y": ("a.example.net/", "block"),
             "http://net": (None, "allow"), "http://site.org#z": ("org", "block"), "site.org": (None, "allow"), "": (None, "allow")}
    frame = spark.createDataFrame([(None, None)] + [(i, u) for i, u in enumerate(pages)] * 2, "page_id long, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for block in (1 << 24, 20):       # all rules at once, and few at a time
        monkeypatch.setattr(urls, "BLOCK_BYTES", block)
        rows = urls.judge_urls(frame, listed).collect()
        assert len(rows) == 2 * len(pages) + 1
        got = {r["page_id"]: (r["rule"], r["verdict"]) for r in rows}
        assert got == {None: (None, "allow"), **dict(enumerate(pages.values()))}


@pytest.mark.parametrize("text,expected", [("", []), ("a b", [b"a", b"b"]), ("É1-x", ["É1".encode(), b"x"])])
def test_words(text, expected):
    assert decontaminate.words_of(text.encode()) == expected


def test_secrets_in_very_long_and_mixed_tokens(spark):
    # Random-looking strings made up for the test.
    digits = "0123456789abcdef" * 2
    mixed = "Zq7-Xw2_Kd9/Rt4+" + digits + "Lm8Pv3Ys6Bn1Gh5Jc0"
    docs = spark.createDataFrame([(1, "a1-" * 333_333), (2, f"see {mixed} there"), (3, digits)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert found == {1: "a1-" * 333_333, 2: "see [REDACTED] there", 3: "[REDACTED]"}
