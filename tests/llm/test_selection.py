"""Filter audit, importance resampling and language identification on small made-up texts, odd rows included."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter
from itertools import permutations
from zlib import crc32

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [sys.path[0], os.environ.get("PYTHONPATH")]))

from tierscope.llm import resampling
from tierscope.llm.filter_audit import audit_filters, path_counts
from tierscope.llm.language_id import identify_languages, languages_of_documents, learn_languages
from tierscope.llm.resampling import resampled

SCHEMA = "doc_id bigint, text string, lang string, `key` string, words string, part string, row bigint, n bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_rows():
    """Invented texts of few words, so that they repeat; some fail several filters. Copies, blank lines and odd rows follow."""
    r = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["The", "SHOUT", "été", "a-b", "x_1", "50%", "#tag"]
    line = lambda: " ".join(r.choice(words) for _ in range(r.randint(0, 30)))
    shared = [line() for _ in range(5)]
    texts = ["\n".join(r.choice([line(), r.choice(shared)]) for _ in range(r.randint(1, 12))) for _ in range(80)]
    texts += [texts[3]] * 4 + [texts[5]] * 2 + [None, "", "", " \n\n\t", "one", "\n\none\n \ntwo\n", "AB\r\nCD\x1cEF\n\n", "word " * 40_000]
    texts += [" ".join(f"v{i}" for i in range(150)), " ".join(f"v{i}" for i in range(150)) + " $"]
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    return rows + [(7, rows[7][1], "en"), (8, "other", "en"), (None, rows[3][1], "en"), (None, "no id", None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*x, "x", "x", "x", 1, 1) for x in rows], SCHEMA).repartition(3)


def expected_audit(rows, labels):
    """Apply all filters in all orders, one document at a time."""
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        earlier = any((b or "") == text and (a if a is not None else -1) < (doc_id if doc_id is not None else -1) for a, b, _ in rows)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), re.search(r"[#$%&*|]", text), earlier]
        return {name for name, failed in zip("ABCDE", tests) if failed}

    failed = [(lang or "", fails(i, t or ""), labels.get(i, (0, 0))) for i, t, lang in rows]
    out, totals = {}, Counter()
    for part in {x[0] for x in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [x for x in failed if x[0] == part]
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                failing = [x for x in failed if x[0] == part and name in x[1]]
                totals[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(x[1] == {name} for x in failing),
                    sum(x[2][0] == 1 for x in gone), sum(x[2][1] == 1 for x in gone),
                ]
    return {key: (*value, totals[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_filter_audit_matches_applying_every_order(spark, rows, docs):
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 95, 3)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(3, 0, None), (5000, 1, 1)], LABELS)
    found = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, table).collect()}
    assert found == expected_audit(rows, labels)


def test_orders_through_the_lattice_are_all_counted():
    reaching, leaving = path_counts(5)
    assert reaching[-1] == leaving[0] == 120
    assert reaching[0b00111] == 6 and leaving[0b00111] == 2


def test_filter_audit_of_nothing_is_empty(spark, docs):
    assert audit_filters(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def features_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected_draw(rows, target):
    """Whole texts at once, without any regard to lines."""
    bucket = lambda x: crc32(x.encode()) % resampling.BUCKETS
    corpus, aim = (Counter(bucket(f) for t in texts for f in features_of(t)[1]) for texts in ([x[1] for x in rows], target))
    n, m, b = sum(corpus.values()), sum(aim.values()), resampling.BUCKETS
    gain = lambda x: math.floor(1000 * math.log((aim[x] + 1) * (n + b) / ((corpus[x] + 1) * (m + b))))
    out = []
    for doc_id, text, _ in rows:
        words, features = features_of(text)
        weight = sum(gain(bucket(x)) for x in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(features), weight, score, None, len(words)])
    able = [x for x in out if x[5] >= 20]
    able.sort(key=lambda x: (-x[3], x[0] is None, x[0] or 0, x[1]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(x[:5]) for x in out), key=repr)


def test_resampling_matches_features_of_whole_texts(spark, rows, docs):
    target = ["w1 w2 w3 the w4\nw5 été", "w1 w2", None, ""]
    found = resampled(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == expected_draw(rows, target)


def test_common_lines_are_joined_apart_without_change(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(resampling, "COMMON_SHARE", 40)
    found = resampled(docs, spark.createDataFrame([("w1 w2",)], "text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == expected_draw(rows, ["w1 w2"])


def test_resampling_of_empty_tables(spark, docs, rows):
    nothing = spark.createDataFrame([], "text string")
    assert resampled(docs.limit(0), nothing).count() == 0
    assert resampled(docs, nothing).count() == len(rows)


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in languages_of_documents(spark, folder).collect() if r.held_out]
    assert len(found) > 100 and all(crc32(str(r.doc_id).encode()) % 5 == 0 for r in found)
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def invented_languages(n):
    """Made-up languages with syllables of their own; the last one is rare."""
    r = random.Random(1)
    syllables = {"xa": ["ba", "lo", "ki", "mu"], "xb": ["ñe", "stra", "cht", "ov"], "xc": ["ий", "на", "по", "кт"]}
    word = lambda lang: "".join(r.choice(syllables[lang]) for _ in range(r.randint(1, 4)))
    langs = ["xc" if i % 10 == 0 else "xa" if i % 2 else "xb" for i in range(n)]
    return [(i, " ".join(word(lang) for _ in range(r.randint(5, 60))), lang) for i, lang in enumerate(langs)]


def test_language_of_odd_texts(spark):
    known = invented_languages(400)
    docs = spark.createDataFrame(known + [(401, None, "xa"), (402, "", None), (None, "balo", "xa")], "doc_id bigint, text string, lang string")
    model = learn_languages(docs)
    assert model.languages == ["xa", "xb", "xc"]
    odd = [(1, None), (2, ""), (3, "12 +-!\n"), (4, "BALO, KIMU! 77 " * 30_000), (None, "стра на покт по"), (1, "ñestra ovcht")]
    rows = spark.createDataFrame([(*x, "x", 1.0, False) for x in odd], "doc_id bigint, text string, lang_pred string, score double, held_out boolean")
    found = identify_languages(rows, model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "xa", "xc", "xb"]
    assert [r.score == 0 and not r.accepted for r in found] == [True, True, True, False, False, False]


def test_language_model_of_nothing_knows_no_language(spark):
    docs = spark.createDataFrame([(5, "text", None)], "doc_id bigint, text string, lang string")
    model = learn_languages(docs)
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), model).count() == 0
