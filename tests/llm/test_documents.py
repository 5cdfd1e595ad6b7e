"""The document operators on small made-up tables with odd rows, against brute force where SQL has no word for it."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftlens.llm import decontamination, graded_quality, language_id, near_duplicates, packing, quality_rules, secret_scan
from driftlens.llm.main_text import extract_main_text, main_text
from driftlens.llm.training import sample

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, host string"


def _prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + int(d)) for d in str(x)) for x in rng.integers(100, 600, n))


def _edited(text, seed, edits):
    words, rng = text.split(), np.random.default_rng(seed)
    for i in rng.integers(0, len(words), edits):
        words[i] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = _prose(0, 120)
    texts = [_edited(base, i, i % 9) for i in range(24)] + [_prose(i, 80) for i in range(1, 8)]
    texts += [None, "", " \t\n", "two words", "two words", "Two  WORDS", base.upper(), _prose(99, 20_000)]
    out = [(i, t, "en", None if i % 5 == 0 else "a", 0, "x") for i, t in enumerate(texts)]
    return [*out, out[0], (3, _prose(50, 60), None, "a", None, None), (None, "no id here at all", None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SETS, 4])
def test_near_duplicate_groups(rows, documents, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    ids = [r[0] for r in rows]
    least = {g: min((ids[i] for i in range(len(rows)) if group[i] == g and ids[i] is not None), default=None) for g in group}
    expected = sorted((str(ids[i]), len(sets[i]), str(least[group[i]] if sets[i] else ids[i])) for i in range(len(rows)))
    found = near_duplicates.near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_short_texts_at_the_limit_are_linked():
    for seed in range(3000):
        text = _prose(seed, 8)
        pair = [near_duplicates.shingles(t, 4) for t in (text, text.rsplit(" ", 1)[0])]
        bands = [near_duplicates.band_keys(near_duplicates.registers(x)) for x in pair]
        assert [len(x) for x in pair] == [5, 4] and np.isin(*bands).any()
        assert near_duplicates.linked(pair, 80).tolist() == [0, 0]


def test_one_document_of_each_group_stays(documents):
    kept = near_duplicates.one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and set(range(24, 31)) <= set(ids) and None in ids


def test_furniture_is_removed_and_depleted_documents_go(spark):
    menu = "Home Products Imprint Contact and legal notes of this made-up shop page 1"
    texts = [f"{menu}\n{_prose(i, 30)}" for i in range(30)] + [f"{menu}\nshort rest"] + [_prose(200, 30)] * 40
    df = spark.createDataFrame([(i, t, "shop") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(df).collect()}
    assert got[0].kept and got[0].clean_text == _prose(0, 30)
    assert not got[30].kept and not got[30].base_failed and got[30].n_left == 2
    assert got[40].kept and got[40].clean_text == _prose(200, 30)


def test_line_in_a_tenth_of_a_hosts_texts_is_furniture(spark):
    notice = "This made-up notice stands below every tenth text of the site and says nothing new"
    texts = [f"{_prose(i, 30)}\n{notice}" if i % 10 == 0 else _prose(i, 30) for i in range(300)] + [f"{notice}\nshort rest"]
    df = spark.createDataFrame([(i, t, "news") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(df).collect()}
    assert all(got[i].kept and got[i].clean_text == _prose(i, 30) for i in range(300))
    assert not got[300].kept and not got[300].base_failed and got[300].n_left == 2


def test_ledger_scans_only_what_is_new(spark):
    # Made-up credentials.
    df = spark.createDataFrame([(1, "é password: 'abcdef12' token=ab1"), (2, "é password: 'abcdef12' token=ab1"), (3, None)], "doc_id long, text string")
    findings, ledger = secret_scan.scan(df)
    assert [(r.kind, r.start, r.end) for r in findings.collect()] == [("assign", 2, 21)]
    assert ledger.count() == 2 * len(secret_scan.RULES)
    spans = {r.doc_id: len(r.spans) for r in secret_scan.spans_by_document(df, findings).collect()}
    assert spans == {1: 1, 2: 1, 3: 0}
    assert secret_scan.redact(df, findings).where("doc_id = 1").first().text == "é [secret]' token=ab1"
    assert secret_scan.scan(df, ledger)[1].count() == 0
    assert secret_scan.scan(df, ledger)[0].count() == 0
    newer = (*secret_scan.RULES[:-1], secret_scan.Rule("private_key", 3, "PRIVATE", 0, 1))
    assert {(r.kind, r.version) for r in secret_scan.scan(df, ledger, newer)[1].collect()} == {("private_key", 3)}


def test_findings_of_earlier_runs_are_kept(spark, tmp_path):
    # Made-up credentials; the columns blob and Spans belong to the documents.
    schema, folder = "doc_id long, text string, blob string, Spans int", str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, "my token=abcdef1", "b", 1), (2, "nothing", "b", 2)], schema)
    both = first.unionByName(spark.createDataFrame([(3, "passwd: qwertz99, or", "c", 3), (4, None, None, None)], schema))
    assert secret_scan.scan_new(first, folder).count() == 1
    for _ in range(2):
        found = secret_scan.scan_new(both, folder)
        masked = secret_scan.redact(both, found)
        assert masked.columns == both.columns
        assert sorted(masked.collect()) == sorted([(1, "my [secret]", "b", 1), (2, "nothing", "b", 2), (3, "[secret], or", "c", 3), (4, None, None, None)], key=lambda r: r[0])
        assert {r.doc_id: len(r.spans) for r in secret_scan.spans_by_document(both, found).collect()} == {1: 1, 2: 0, 3: 1, 4: 0}
    assert spark.read.parquet(f"{folder}/ledger").count() == 4 * len(secret_scan.RULES)
    newer = (secret_scan.Rule("assign", 9, "qwertz", 0, 1),)
    assert [(r.version, r.start) for r in secret_scan.scan_new(both, folder, newer).collect()] == [(9, 8)]


def test_base_secrets_of_whole_texts(spark, data_root):
    """Every span of a plain scan with Python's patterns, in code points."""
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet", f"{data_root}/odd/documents.parquet").select("doc_id", "text").distinct()
    got = secret_scan.spans_by_document(df, secret_scan.scan(df)[0]).join(df, "doc_id").select("text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"), "blob", "spans")
    for r in got.where("own = blob").collect():
        want = sorted((m.start(), k, m.end()) for k, (p, g, least) in kinds.items() for m in re.finditer(p, r.text or "", re.A) if len(m[g]) >= least)
        assert sorted((s.start, s.kind, s.end) for s in r.spans if s.kind in kinds) == want


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random letters between the usual marks.
    rng = np.random.default_rng(5)
    lines = ["".join(rng.choice(list("ABCDEFxyzw0189+/"), n)) for n in (64, 64, 64, 21)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    key = "\n".join([begin, *lines, end])
    texts = {
        f"é before\n{key}\nafter it": "é before\n[secret]\nafter it",
        f"{key}\nbetween\n{key}": "[secret]\nbetween\n[secret]",
        key.replace(begin, f"{begin}\n{head}"): "[secret]",
        'k = "' + key.replace("\n", "\\n") + '" # end': 'k = "[secret]" # end',
        key.replace("\n", " ") + " after it": "[secret] after it",
        "\n".join([begin, *lines]) + "\nafter it": "[secret]\nafter it",
        "\r\n".join([begin, head, *lines]): "[secret]",
        "\n".join([begin, *lines, "-----BEGIN CERTIFICATE-----"]): "[secret]\n-----BEGIN CERTIFICATE-----",
        f"The line {begin} opens a key file.": "The line [secret] opens a key file.",
        "\n".join([begin, *(lines[:3] * 20_000), end]): "[secret]",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = secret_scan.redact(df, secret_scan.scan(df)[0])
    assert [r.text for r in clean.orderBy("doc_id").collect()] == list(texts.values())


def test_languages_and_grades_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    train, test = documents.where("doc_id % 3 > 0"), documents.where("doc_id % 3 = 0")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !?"), (-4, "½ ²")], "doc_id long, text string")
    got = language_id.identify(test.select("doc_id", "text").unionByName(odd), train)
    assert {(r.lang_pred, r.score) for r in got.where("doc_id < 0").collect()} == {("und", 0.0)}
    assert got.join(test, "doc_id").where("lang_pred = lang").count() >= 0.97 * test.count()

    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rated = documents.join(labels, "doc_id").withColumn("grade", F.expr("if(toxic = 1, 0, 1 + quality)"))
    graded = graded_quality.grade(rated.where("doc_id % 3 = 0"), rated.where("doc_id % 3 > 0"), 2).join(rated, "doc_id")
    assert graded.where("(tail_probability >= 0.5) = (grade = 2)").count() >= 0.9 * graded.count()
    assert graded_quality.grade(odd, rated.limit(0), 2).where("expected_grade is null").count() == 4


def test_copies_do_not_crowd_out_other_labels(spark):
    rows = spark.range(20_000).selectExpr("'one text many times' as text", "'en' as lang").unionByName(
        spark.createDataFrame([(_prose(i, 9), "fr") for i in range(50)] + [(_prose(i, 9), "de") for i in range(2000)] + [("x", None)], "text string, lang string")
    )
    counts = {r["lang"]: r["count"] for r in sample(rows, "lang", 300, "text").groupBy("lang").count().collect()}
    assert counts["en"] == 1 and counts["fr"] == 50 and 200 < counts["de"] <= 600 and len(counts) == 3


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="page"><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice"><p>We use cookies, many, many cookies.</p></div><div id=wrap><div class="story"><h1>A &amp; B</h1>
<p>First, with <b>bo</b>ld&nbsp;text,<br>and more.<p>Second one, longer than the first, as it goes on.<script>var p="</p>";</script>
<form><input><p>Your mail, please, now</p></form></div><aside><p>Side, side, side, side.</p></aside>
<div class="comments"><p>Nice, really, nice, very nice, great, thanks, bye.</p></div></div><footer>(c)</footer>"""


def test_main_text(spark):
    assert main_text(PAGE) == "A & B First, with bold text, and more. Second one, longer than the first, as it goes on."
    assert main_text("<article><h1>x</h1><section><p>a</p></section><section><p>b, c, d</p></section></article>") == "x a b, c, d"
    assert main_text("<p>extra<wbr>ordinary<img src=x>, a<br>b<input>c") == "extraordinary, a bc"
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    df = spark.createDataFrame([(1, "u", None), (2, None, ""), (2, None, "<p>x < y"), (None, "v", "<nav>menu</nav>")], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_main_text(df).collect()) == ["", "", "", "x < y"]


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="no-sidebar"', "form id=page", 'div class="widget"', "aside"])
def test_wrappers_around_an_article_are_no_clutter(wrapper):
    story = "<h1>A</h1><p>First, a paragraph, as long as it gets.</p><p>Then, another one, to end it.</p>"
    rest = '<div class="sidebar"><p>Side, side.</p></div><div id="comments"><article><p>' + "Nice, really, nice. " * 20 + "</p></article></div>"
    text = "A First, a paragraph, as long as it gets. Then, another one, to end it."
    tag = wrapper.split()[0]
    assert main_text(f"<{wrapper}><article>{story}</article>{rest}</{tag}>") == text
    assert main_text(f"<{wrapper}><article>{story}</article></{tag}>{rest}") == text
    if tag != "aside":
        assert main_text(f"<{wrapper}><div>{story}</div>{rest}</{tag}>") == text


def test_benchmark_items_with_few_edits(spark):
    item = _prose(7, 60)
    close = item.replace("b", "B", 20).replace(" ", "\n", 5)
    typo = item[:100] + "xy" + item[102:]
    far = _edited(item, 1, 25)
    texts = [f"é {_prose(1, 50)} {t} {_prose(2, 50)}" for t in (item, close, typo, far)] + [None, "", item[:150]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, " "), (8, "w")], "item_id long, text string").where("item_id < 8")
    got = {r.doc_id: r for r in decontamination.contaminated(df, items).collect()}
    assert set(got) == {0, 1, 2}
    assert texts[0][got[0].start : got[0].end] == item and got[0].edits == got[1].edits == 0 and got[2].edits == 2
    assert [r.doc_id for r in decontamination.clean_documents(df, items).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert decontamination.contaminated(df, items.limit(0)).count() == 0


def _fewest_edits(item, text):
    """Edit distance between ``item`` and the nearest stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_edits_of_benchmark_items_are_the_fewest():
    rng, found = np.random.default_rng(4), 0
    for _ in range(200):
        letters = ["".join(rng.choice(list("abcde fg"), n)) for n in (40, rng.integers(14, 70), 40)]
        item = " ".join(letters[1].split())
        copy = list(item)
        for at in rng.integers(0, len(item), rng.integers(0, len(item) // 12 + 3)):
            copy[at] = rng.choice(["", "z", f"z{copy[at]}"])
        text = " ".join("".join([letters[0], *copy, letters[2]]).split())
        edits = _fewest_edits(item, text)
        got = [m[3] for m in decontamination._matches(decontamination.Index([(1, item)]), text)]
        assert got == ([edits] if edits <= len(item) * 8 // 100 and len(item) > 12 or edits == 0 and got else [])
        found += len(got)
    assert found > 50


def test_short_items_are_whole_words_and_long_runs_are_short(spark):
    items = spark.createDataFrame([(1, "yes"), (2, "été"), (3, "-" * 200), (4, "a made-up title " + "-" * 200), (5, "东京")], "item_id long, text string")
    texts = ["Yesterday, eyes", "Oh, YES.", "étés", "un été", "-" * 300_000, "= " * 50_000, "A made-up title\n----------", "在东京的"]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(df, items).collect()) == [(1, 1), (3, 2), (6, 4), (7, 5)]
    assert sorted(decontamination.clean_documents(df, items).select("doc_id", "row").collect()) == [(i, i) for i in (0, 2, 4, 5)]


def test_bucket_limits_are_optimal():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 40, 12)), rng.integers(1, 30, 12)
    counts = counts[: len(lengths)]

    def padded(limits):
        return sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts))

    best = min(padded((*some, lengths[-1])) for k in range(3) for some in combinations(lengths[:-1], k))
    assert padded(packing.bucket_limits(lengths, counts, 3)) == best


def test_batches_hold_every_token_once(documents, rows):
    got = packing.pack(documents, max_tokens=50, buckets=3, batch_tokens=400).toPandas()
    assert got.n_tokens.sum() == sum(len((r[1] or "").split()) for r in rows)
    assert not got.duplicated(["batch_id", "slot"]).any()
    assert got.groupby("batch_id").bucket_tokens.agg(["nunique", "sum"]).max().tolist() == [1, 400]
    assert (got.n_tokens <= got.bucket_tokens).all()


def test_pipeline_stages_on_odd_and_empty_tables(spark, documents, odd):
    for docs in (documents, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stage(spark, docs, odd).cache()
            if stage is not corpus_pipeline.pack_batches:
                assert docs.columns == columns
        assert docs.count() == docs.select("batch_id", "slot").distinct().count()
