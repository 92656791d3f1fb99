"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import base64
import hashlib
import os
import random
import re
import sys

import duckdb
import numpy as np
import pytest
import regex
import tiktoken
import zstandard
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [sys.path[0], os.environ.get("PYTHONPATH")]))

import corpus_pipeline
from tierscope.llm import near_dedup, passages
from tierscope.llm.byte_bpe import RANKS_FILE, SPLIT, load_encoder, token_digests
from tierscope.llm.edit_counts import TokenTree, count_after_edits, load_counter
from tierscope.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, exact_duplicates_of_documents
from tierscope.llm.host_rules import quality_verdicts
from tierscope.llm.id_coder import TOKENIZER_FILE, decode_blocks, encode_blocks, pre_token_starts, read_ids, text_encoder, write_ids
from tierscope.llm.main_text import extract_main_text, main_text
from tierscope.llm.mixing import mix_sources
from tierscope.llm.near_dedup import near_duplicates
from tierscope.llm.passages import remove_repeated_passages
from tierscope.llm.run_index import RunLengthIndex
from tierscope.llm.tables import stored
from tierscope.llm.toxicity import LinearModel, judged_by_labels, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, host string, size string, rep string"
WORDS = "the river runs past old mills and quiet towns before it meets a wide grey sea where boats wait for wind".split()


def made_up_rows():
    """Invented texts: random word order, exact and near copies, shared passages, and odd rows."""
    r = random.Random(5)
    text = lambda n: " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))
    rows = [(i, text(r.randint(3, 120))) for i in range(60)]
    long = text(3000)
    rows += [(100, rows[3][1].upper()), (101, rows[3][1]), (102, None), (103, ""), (104, "  \n\t"), (105, long)]
    rows += [(106 + i, re.sub(r"^\S+", f"other{i}", long)) for i in range(5)]
    rows += [(120, f"É\x1c{rows[7][1]}\n{rows[8][1]}"), (121, "one"), (122, "one")]
    return [(i, t, None, [None, "a", "b", "https://C.example/x"][i % 4], 0, "x", "x", "x", "x") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, rows, none):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(none).count() == 0


def test_near_duplicates(docs, rows, none):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(lowered(t))) else set() for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(none).count() == 0


def test_crowded_groups_keep_every_link(spark, monkeypatch):
    """Made-up texts: many near copies of one text, chains that leave it step by step, and pairs beside it."""
    monkeypatch.setattr(near_dedup, "PART", 16)
    r = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        words = list(base)
        words[r.randrange(60)] = f"x{i}"
        rows.append(words)
    for chain in range(12):
        words = list(base)
        for step in range(1, 6):
            words = [*words[:-4 * step], *[f"c{chain}s{step}n{k}" for k in range(3)], *words[len(words) - 4 * step + 3 :]]
            rows.append(words)
    for pair in range(20):
        own = [f"p{pair}n{k}" for k in range(14)]
        rows += [base[:46] + own, base[:46] + own[:-1] + ["end"]]
    ids = list(range(len(rows)))
    r.shuffle(ids)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in zip(ids, rows)], "doc_id bigint, text string").repartition(4)
    sets = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, w in zip(ids, rows)}
    component = {i: i for i in ids}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    assert {x.doc_id: x.component_id for x in near_duplicates(docs, words=4).collect()} == {i: top(i) for i in ids}
    assert 1 < len({top(i) for i in ids}) < len(ids)


def test_rows_that_meet_grow_with_a_dense_group(spark, monkeypatch):
    """Ten times the members of one dense group send ten times the rows, and none meet again."""
    monkeypatch.setattr(near_dedup, "PART", 32)
    sent, apart = [], []
    links, rows_apart = near_dedup._links, near_dedup._apart

    def counted(members, percent):
        sent.append(members.count())
        return links(members, percent)

    def counted_apart(rows, roots):
        apart.append(rows_apart(rows, roots).count())
        return rows_apart(rows, roots)

    monkeypatch.setattr(near_dedup, "_links", counted)
    monkeypatch.setattr(near_dedup, "_apart", counted_apart)
    for n in (200, 2000):
        signed = spark.range(n).select(F.lit(1).alias("band"), F.col("id").alias("rep"))
        own = spark.range(n).select(F.col("id").alias("own_rep"), F.lit(bytes(4 * near_dedup.VALUES)).alias("signature"))
        assert near_dedup._linked(signed, "band", own, 80).where("root = 0").count() == n - 1
    assert sent == [400, 4000] and apart == [0, 0]


def test_repeated_passages(docs, rows, none):
    first, expected = {}, {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        expected[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, dtype=np.uint8)[~gone]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert remove_repeated_passages(none).count() == 0


def test_strings_around_a_common_phrase_spread(spark, monkeypatch):
    """Made-up texts that have one phrase in common, each with other words around it."""
    monkeypatch.setattr(passages, "CROWD", 100)
    r = random.Random(6)
    other = lambda: " ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(12))
    phrase = " all rights to this text are held by its writers and may not be sold "
    texts = [other() + phrase + other() for _ in range(600)]
    texts += [texts[5][:-9], texts[7][60:130]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(3)
    chunks = stored(passages.in_chunks(docs), "chunks")
    rows = passages.meeting_strings(chunks, stored(passages.shared_anchors(chunks, 2), "anchors"), 16).collect()
    in_group = {}
    for row in rows:
        in_group[row.group] = in_group.get(row.group, 0) + len(zstandard.decompress(row.strings))
    assert max(in_group.values()) < 2 * sum(in_group.values()) / 16
    found = {x.doc_id: (x.n_removed, bytes(x.kept)) for x in remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in enumerate(texts):
        data, gone = text.encode(), np.zeros(len(text), dtype=bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        assert found[i] == (gone.sum(), bytes(np.frombuffer(data, dtype=np.uint8)[~gone]))


def test_run_length_index_matches_search():
    r = random.Random(3)
    for _ in range(100):
        strings = list({bytes(r.choice(b"ab\0") for _ in range(r.randint(1, 30))) for _ in range(8)})
        owners = np.array([r.randint(0, 99) for _ in strings])
        queries = [bytes(r.choice(b"abx\0") for _ in range(r.randint(0, 40))) for _ in range(4)]
        for query, found in zip(queries, RunLengthIndex(strings, owners, 4).matches(queries)):
            for k, owner in enumerate(found):
                part = query[k : k + 4]
                holds = [o for s, o in zip(strings, owners) if len(part) == 4 and part in s]
                assert owner == min(holds, default=-1)


def test_quality_counts(docs, rows, none):
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for i, text, *_ in rows:
        w, windows, again = words_of(text), {}, set()
        for k in range(len(w) - 2):
            windows.setdefault(tuple(w[k : k + 3]), []).append(k)
        for places in windows.values():
            again |= {p + k for p in places for k in range(3)} if len(places) > 1 else set()
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (r.kept and r.base_failed)
    assert quality_verdicts(none).count() == 0


def test_mix_comes_near_its_targets(docs, none):
    mixed = mix_sources(docs).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all() and (mixed.taken % mixed["size"].clip(lower=1) == 0).all()
    for _, own in mixed.groupby("source", dropna=False):
        target, size = own.target.iloc[0], own.source_size.iloc[0]
        assert target <= 2 * size and abs(own.taken.sum() - target) <= own["size"].max()
    again = mix_sources(docs).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))
    assert mix_sources(none).count() == 0


@pytest.fixture(scope="module")
def reference_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_byte_bpe(docs, rows, none, reference_tokens):
    encoder, r = load_encoder(), random.Random(1)
    encoder.ready()
    for _ in range(3000):
        text = "".join(r.choice("aeiou thing's 'll 12²Ⅷ一é\x1c\x85\xa0\n\t🙂_-!<|endoftext|>") for _ in range(r.randint(0, 30)))
        assert list(encoder.encode(text)) == reference_tokens(text)
    for row in token_digests(docs, encoder).collect():
        text = next(t for i, t, *_ in rows if i == row.doc_id) or ""
        ids = np.array(reference_tokens(text), dtype="<u4")
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(none, encoder).count() == 0


def test_id_blocks_round_trip():
    r = np.random.default_rng(1)
    for n in (1, 256, 257, 5000, 70000):
        for top in (3, 50257, 1 << 20):
            ids = (r.zipf(1.3, n) % top).astype(np.uint32)
            payloads, checksums = zip(*encode_blocks(ids))
            assert (decode_blocks(list(payloads), list(checksums), n) == ids).all()
    with pytest.raises(ValueError):
        decode_blocks(list(payloads), [x + 1 for x in checksums], n)


def test_coded_ids_take_little_more_than_their_entropy():
    r = np.random.default_rng(2)
    ids = r.permutation(5_000)[r.zipf(1.2, 300_000) % 5_000]  # common ids lie anywhere
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert sum(len(payload) for payload, _ in encode_blocks(ids)) * 8 < 1.1 * len(ids) * -(share * np.log2(share)).sum()


def test_pre_tokens_start_where_the_pattern_splits():
    r, pattern = random.Random(4), regex.compile(SPLIT)
    for _ in range(3000):
        texts = ["".join(r.choice("''strevlmdS   \n\t1²é中🙂-\x1c\x85\xa0\u3000\u0301") for _ in range(r.choice([0, 2, 20]))) for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])[:-1]
        expected = [at + m.start() for at, text in zip(first, texts) for m in pattern.finditer(text)]
        assert pre_token_starts(np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4"), first).tolist() == expected


def test_a_process_encodes_each_pre_token_once(monkeypatch):
    import tokenizers

    seen = []

    class Counting:
        def __init__(self, file):
            self.own = tokenizers.Tokenizer.from_file(file)

        def encode(self, words, **options):
            seen.extend(words)
            return self.own.encode(words, **options)

    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counting = Counting(file)
    text_encoder.cache_clear()
    with monkeypatch.context() as patched:
        patched.setattr(tokenizers, "Tokenizer", type("Loader", (), {"from_file": staticmethod(lambda _: counting)}))
        first = text_encoder(file)(["one two two", "", "one"])
    again = text_encoder(file)(["one two", "three"])
    text_encoder.cache_clear()
    assert sorted(seen) == [" two", "one", "three"]
    assert [len(x) for x in first + again] == [4, 1, 2, 3, 2]


def test_written_ids(spark, docs, rows, none, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    write_ids(docs, f"{scratch}/ids")
    found, start = {r.doc_id: (r.start, bytes(r.ids)) for r in read_ids(spark, f"{scratch}/ids").collect()}, 0
    for i, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    write_ids(none, f"{scratch}/none")
    assert read_ids(spark, f"{scratch}/none").count() == 0


def test_counts_follow_edits(spark):
    count, r = load_counter(), random.Random(2)
    for _ in range(200):
        text = "".join(r.choice("ab c  d\n'st 1!é") for _ in range(r.choice([0, 5, 900, 3000])))
        tree = TokenTree(text, count)
        for _ in range(5):
            at, removed, new = r.randint(0, len(text)), r.choice([0, 1, 5, 700]), r.choice(["", " x", "\n\n", "y"])
            tree.edit(at, removed, new)
            text = text[:at] + new + text[at + removed :]
            assert "".join(tree.leaves) == text and tree.n_tokens == count(text)
    schema = "doc_id bigint, text string, edits array<struct<at:bigint,removed:bigint,inserted:string>>"
    edited = spark.createDataFrame([(1, "a b", [(0, 1, "xyz")]), (2, None, None), (3, "a", [None, (9, None, None)])], schema)
    assert {r.doc_id: r.chars_after for r in count_after_edits(edited).collect()} == {1: 5, 2: 0, 3: 1}


def test_growing_text_encodes_little_more_than_its_edits():
    count, text = load_counter(), ""
    tree = TokenTree(text, count)
    for i in range(2_000):
        at = len(text) // 10 * 5  # between two words
        tree.edit(at, 0, " word")
        text = text[:at] + " word" + text[at:]
    assert "".join(tree.leaves) == text and tree.n_tokens == count(text)
    assert tree.encoded_chars < 2_000 * 2_000 and max(map(len, tree.leaves)) < 1_000


def test_one_document_does_not_reject_its_host(spark):
    """Half of the hosts have one document full of symbols; one large host has many of them."""
    clean = " ".join(f"word{i}" for i in range(80))
    bad = " ".join(f"#{i}#$%&|#$%" for i in range(80))
    rows = [(i, bad if i % 2 else clean, f"host{i}") for i in range(200)]
    rows += [(1000 + i, clean if i % 20 == 0 else bad, "large") for i in range(400)]
    found = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(found[i] for i in range(200)) and not any(found[1000 + i] for i in range(400))


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var x='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies and the like on this site for you and us.</div>"
        "<article><h1>Short  title</h1><p>The mill &amp; the river are in a town that is old and it was quiet then.<br>Yes."
        "<p>End.<aside>See also this</aside><section id=comments><p>I like it and you are right about the mill in the town.</section>"
        "</article><footer>&copy; us</footer></body></html>"
    )
    text = "Short title\nThe mill & the river are in a town that is old and it was quiet then. Yes.\nEnd."
    assert main_text(page) == text
    pages = spark.createDataFrame([(1, "u", page, 9), (2, None, None, 9), (3, "u", "", 9)], "page_id bigint, url string, html string, text int")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_main_text_without_article():
    menu, footer = "<nav><a href=/>Home</a></nav>", "<footer>Our address</footer>"
    links = "<ul><li><a href=/a>News</a><li><a href=/b>Weather</a></ul>"
    polish = "Stary młyn stoi nad rzeką od wielu lat i nikt już nie pamięta jego budowniczych."
    chinese = "河边的老磨坊已经有一百多年的历史，村里的人都说那里的风景在秋天最美丽，游客也越来越多。"
    english = "The mill is by the river and it was there before the town had a name."
    for lines in ([polish], [chinese], ["Rain.", "Then sun."], ["The mill", "By A. Miller", english, "It stands.", "Go and see."], [polish, "Old mill", english]):
        body = "".join(f"<p>{x}</p>" for x in lines)
        for before, after in ((menu, footer), (links, links), (menu + links, links + footer)):
            assert main_text(f"<body>{before}<div>{body}</div>{after}</body>") == "\n".join(lines)
    assert main_text(f"<body><p>{english}</p>{links}<p>All rights reserved</p></body>") == english


def test_main_text_in_elements_with_telling_names():
    text = "The mill is by the river and it was there before the town had a name."
    comment = "I like it and you are right about the mill in the town, it was quiet."
    article = f"<article class='post category-social'><p>{text}</p></article>"
    comments = f"<div id=comments><article class=comment><p>{comment}</p></article></div>"
    for page in (
        f"<div class='content has-sidebar'>{article}</div>",
        f"<div class='widget'>{article}</div>",
        f"<main class=sidebar><p>{text}</p></main>",
        f"<div class='content has-sidebar'><p>{text}</p></div>",
        f"<main><div class=sidebar-right>{article}</div></main>",
        f"{article}{comments}",
        f"<main>{article}{comments}</main>",
        f"<div><p>{text}</p></div>{comments}",
        f"{article}<div class='site-footer'><p>{comment}</p></div><ul class='nav-menu'><li>Home</ul>",
        f"<article><p>{text}</p><div class='social-share ad-slot'>Tell a friend</div></article>",
    ):
        assert main_text(f"<body>{page}</body>") == text
    assert main_text(f"<h1>Mills</h1><article class=reply><p>{comment}</p></article>") == f"Mills\n{comment}"


def test_main_text_of_untidy_pages():
    text = "The mill is by the river and it was there before the town had a name."
    comment = "I like it and you are right about the mill in the town, it was quiet."
    menu, article = "<nav><a href=/>Home</a></nav>", f"<article><p>{text}</p></article>"
    search = "<form action=/find><p>Find what you are looking for in all of the pages that are on this site.</p><input><button>Go</button></form>"
    for page in (
        f"<html><head><title>t</title><meta charset=utf-8><body>{menu}{article}",
        f"<html><head><title>t</title>{article}</html>",
        f"<head><style>p{{}}</style><p>{text}",
        f"<head><title>t</title>{text}",
        f"<body><form method=post>{menu}<main><p>{text}</p><select><option>1</select></main></form></body>",
        f"<body><form method=post>{menu}<div><p>{text}</p></div><button>Send</button></form></body>",
        f"<body>{search}{article}</body>",
        f"<body>{search}<div><p>{text}</p></div></body>",
        f"<body><article><p>{text}</p>{search}</article></body>",
        f"<body><a name=top>{article}</body>",
    ):
        assert main_text(page) == text, page
    linked = f"<article><h1><a href=/m>Old mills</a></h1><p><a href=/m>{text}</a></p><p>See.</p><ul><li><a href=/n>Next</a></ul></article>"
    assert main_text(f"<body>{menu}{linked}</body>") == f"Old mills\n{text}\nSee."
    comments = f"<div id=comments><article class=comment><p>{comment}</p></article></div>"
    for short in ("<article><p>Rain.</p></article>", "<article><h1>Rain.</h1></article>", "<div><p>Rain.</p></div>"):
        assert main_text(f"<body>{short}{comments}</body>") == "Rain."
    deep = "<li><a href=/><b><i><u><span><em>Read on about the mill that is in the town and by the river</em></span></u></i></b></a>"
    assert main_text(f"<body><ul>{deep}</ul><p>{text}</p></body>") == text


def test_main_text_of_long_and_no_pages(spark):
    lines = [f"Line {i} of the text that is in the article and goes on and on." for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{x}" for x in lines) + "</article>") == "\n".join(lines)
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_toxicity_on_unseen_documents(spark):
    """Made-up texts in which two invented words, "glorb" and "snark", stand for insults."""
    r = random.Random(4)
    texts = [" ".join(r.choice(WORDS) for _ in range(40)) + (" you glorb snark" if i % 5 == 0 else "") for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r.rejected for r in judged_by_labels(docs, labels).collect()}
    assert found == {i: i % 5 == 0 and i < 600 for i in range(602)}


def test_last_model_of_the_chain_rejects(spark):
    none = np.zeros(0, dtype=np.uint64)
    chain = [LinearModel(none, np.array([9.0])), LinearModel(none, np.array([-20.0, 10.0]))]
    row = toxicity(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), chain, ["first", "last"]).first()
    assert row["first"] > 0.9 and row["last"] < 0.1 and not row["rejected"]


def test_pipeline_stages_tell_rows_with_equal_ids_apart(spark, scratch):
    """Made-up texts with repeated and null ids; the invented word "glorb" stands for an insult."""
    r = random.Random(8)
    text = lambda: " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(30))
    a, b, c = text(), text(), text()
    schema = "doc_id bigint, text string, source string"
    rows = [(1, a, "x"), (1, a, "x"), (1, b, "x"), (None, a, "x"), (None, c, None), (None, c, None), (2, b, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, schema).repartition(3)
    listed = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert listed(corpus_pipeline.drop_exact_duplicates(spark, docs, scratch)) == sorted([rows[0], rows[4], rows[6], rows[7]], key=str)
    near = [(i, f"{t} end" if k % 2 and t else t, s) for k, (i, t, s) in enumerate(rows)]
    kept = listed(corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(near, schema), scratch))
    assert sorted((i, (t or "").removesuffix(" end")) for i, t, _ in kept if i) == sorted([(1, a), (1, b)])
    assert len(kept) == 4

    many = [(i % 7 or None, text(), [None, "x", "y"][i % 3]) for i in range(90)]
    docs = spark.createDataFrame(many, schema)
    mixed, counts = corpus_pipeline.mix(spark, docs, scratch).collect(), {}
    for row in mixed:
        counts[row] = counts.get(row, 0) + 1
    assert max(counts.values()) <= 2 and None in {x.doc_id for x in mixed} and None in {x.source for x in mixed}
    assert len(mixed) == mix_sources(docs).agg({"copies": "sum"}).first()[0]

    labelled = [(i, text() + (" glorb" if i % 5 == 0 else ""), "x") for i in range(300)]
    judged = labelled + [(None, f"{a} glorb", "x"), (None, b, "x"), (3, f"{c} glorb", "y")]
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(300) if i != 3], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    clean = listed(corpus_pipeline.drop_toxic(spark, spark.createDataFrame(judged, schema), scratch))
    assert clean == sorted((x for x in judged if "glorb" not in x[1]), key=str)


def test_whole_pipeline(spark, scratch):
    """Made-up texts; the invented word "glorb" stands for an insult. An odd column name comes along to the last stage."""
    r = random.Random(9)
    texts = [" ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(40)) + (" glorb" if i % 5 == 0 else "") for i in range(300)]
    texts += [texts[1], texts[2].upper(), f"{texts[3]} end", None, "", " ".join(f"word{i}" for i in range(60_000))]
    rows = [(i, t, ["x", "y", None][i % 3], i % 2) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, `n of: x` int"
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    for folder, docs in (("full", spark.createDataFrame(rows, schema).repartition(4)), ("empty", spark.createDataFrame([], schema))):
        docs.write.parquet(f"{scratch}/{folder}/documents.parquet")
        labels.write.parquet(f"{scratch}/{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    kept = {r.doc_id: r for r in found}
    assert all(r.text == (texts[r.doc_id] or "") and r.n_tokens == len(r.ids) // 4 for r in found)
    assert len(found) > 100 and not any("glorb" in r.text for r in found)
    assert not {1, 2} & set(kept) and not {3, 302} <= set(kept) and len({303, 304} & set(kept)) <= 1
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_exact_duplicates_match_statement(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    expected = sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_duplicates_of_documents(spark, path).collect())) == expected
