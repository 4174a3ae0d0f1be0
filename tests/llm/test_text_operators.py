"""Text operators against plain versions of themselves, on small tables with odd rows."""

import datetime
import os
import re
import zlib

import numpy as np
import pytest

from homescope.llm import chat, html, minhash, packing, pieces, pii, quality, urls
from homescope.llm.components import connected_components

TEXTS = [None, "", "   ", "one", "one", "The cat sat on the mat, then the cat left. " * 40,
         "The cat sat on the mat, then the cat left. " * 39 + "A dog came.", "naïve  café\n\t日本語 😀", "x" * 5000, "a b " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for node, root in found:
        groups.setdefault(root, set()).add(node)
    assert sorted(map(len, groups.values())) == [40, 61]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pieces_hold_the_tokenizers_ids_and_lie_gapless(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows, tokenizer = packing.pack_documents(docs, path, 512, 1).collect(), Tokenizer.from_file(path)
    want = []
    for doc, text, _ in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(doc, k // 512, zlib.crc32(np.array(ids[k:k + 512], "<u4").tobytes())) for k in range(0, len(ids), 512)]
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in rows) == sorted(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(docs.limit(0), path, 512, 1).count() == 0


def test_fullest_combination_is_the_best_of_all():
    import itertools

    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths, room = rng.integers(1, 30, 7).tolist(), int(rng.integers(5, 90))
        best = max(s for n in range(8) for c in itertools.combinations(lengths, n) if (s := sum(c)) <= room)
        used = packing.fullest({x: lengths.count(x) for x in lengths}, room)
        assert sum(k * v for k, v in used.items()) == best and all(v <= lengths.count(k) for k, v in used.items())


def test_encoding_equals_the_library_and_spans_cover_the_text(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for (_, text, _), row in zip(docs.collect(), pieces.encode_pieces(docs, path).collect()):
        assert row.ids == library.encode(text or "") and row.decoded == library.decode(row.ids)
        if row.ids:
            assert row.starts[0] == 0 and row.ends[-1] == len(text.encode()) and row.starts[1:] == row.ends[:-1]


def test_character_map_normalises_like_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False,
                                                    remove_extra_whitespaces=False, escape_whitespaces=False)
    spec = dict((k, v) for f, value, _ in pieces._fields(library.serialized_model_proto()) if f == 3
                for k, v, _ in pieces._fields(value))
    found = pieces.character_map(spec[2])
    for text in ("ﬁ", "①", "Ｆ", "㍿"):
        assert found[text.encode()].decode() == library.Normalize(text)


def test_near_duplicates_equal_brute_force(docs):
    sets = [set(minhash.shingles((t or "").encode(), 3).tolist()) for t in TEXTS]
    alike = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    for row in minhash.near_duplicates(docs, 3, 85).collect():
        own = sets[row.doc_id]
        assert row.n_shingles == len(own)
        assert row.component_id == min([k for k, s in enumerate(sets) if alike(own, s)] or [row.doc_id])
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_just_similar_enough_share_a_band():
    rng, missed = np.random.default_rng(11), 0
    for _ in range(4000):
        both = rng.integers(0, 2**63, 100, np.uint64)  # 80 of 100 values are shared
        missed += not (minhash.signature_bands(both[:90]) == minhash.signature_bands(both[10:])).any()
    assert missed <= 2


def test_groups_of_edited_copies_do_not_depend_on_the_blocks_of_a_task(spark):
    rng = np.random.default_rng(8)
    base, texts = [f"w{k}" for k in range(120)], []
    for _ in range(150):  # from hardly edited copies to ones that link with nothing
        words = list(base)
        for k in rng.integers(0, 120, rng.integers(0, 12)):
            words[k] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    sets = [minhash.shingles(t.encode(), 3) for t in texts]
    least = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert 1 < len(set(least)) < 150
    for block_hashes in (1500, minhash.BLOCK_HASHES):
        found = minhash.near_duplicates(table, 3, 85, block_hashes=block_hashes).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))


def test_quality_is_learnt_from_labels_and_held_out_rows_agree(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_scores_odd_texts_without_labels(docs, spark):
    rows = quality.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(rows) == len(TEXTS) + 1 and all(0 <= r.score <= 1 for r in rows)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = ["write to ann.b@mail.example.com now", "ann.b@mail.example.com", "4111 1111 1111 1111", "4111 1111 1111 1112",
            "born 1987-03-12", "host 10.20.30.40", "call +1 (856) 555-5105", "version 2.0.1 of 2019", None, ""]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    new = [r.text for r in pii.pseudonymise(table, "key").orderBy("doc_id").collect()]
    assert new[0] == f"write to {new[1]} now" and new[1] != rows[1] and new[1].endswith("@mail.example.com")
    digits = [int(c) for c in new[2] if c != " "]
    assert sum(sum(divmod(d * (2 - k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0 and new[2] != rows[2]
    assert all(a != b for a, b in zip(new[4:7], rows[4:7]))
    assert new[3] == rows[3] and new[7:] == rows[7:]


def test_values_next_to_other_numbers_are_replaced(spark):
    # Made-up personal data: text before the value, the value, text after it.
    rows = [("card ", "4111111111111111", " 12/27"), ("", "4111111111111111", " 123"), ("order 12 ", "4111111111111111", ""),
            ("", "4111 1111 1111 1111", " 123"), ("", "4111-1111-1111-1111", " 1227"), ("order 1234 ", "4111 1111 1111 1111", ""),
            ("12 ", "3782 822463 10005", " 1234"), ("", "4111 1111 1111 1111", " x"), ("", "41111111 11111111", ""),
            ("", "4111111111111111", "-123"), ("call ", "+18565555105", ""), ("born ", "1987-03-12", "T00:00:00")]
    table = spark.createDataFrame([(i, "".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    for (before, value, after), new in zip(rows, pii.pseudonymise(table, "key").orderBy("doc_id").collect()):
        own = new.text[len(before):len(new.text) - len(after)]
        assert new.text == before + own + after and own != value and len(own) == len(value)
    two = "4111 1111 1111 1111 5500 0000 0000 0004"
    new = pii.pseudonymise(spark.createDataFrame([(1, two)], "doc_id long, text string"), "key").head().text
    assert new[:19] != two[:19] and new[20:] != two[20:]


def test_number_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    new = spark.range(35).select(pii.permute_number(F.col("id"), (5, 7), "key", "n").alias("n")).collect()
    assert sorted(r.n for r in new) == list(range(35))


def test_blocked_pages_block_their_aliases_unless_one_is_allowed(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/x", '<link rel="canonical" href="http://bad.net/p">'), (2, "http://b.org", None),
         (3, "HTTP://Q.Bad.net/p?x", ""), (4, None, ""), (5, "no url", ""),
         (6, "http://c.org/", '<meta http-equiv=refresh content="0;url=http://a.org/x"><link rel=canonical href=//good.com/>')],
        "page_id long, url string, html string")
    judge = lambda rules: {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(
        pages, urls.alias_links(pages), urls.rule_table(spark, rules)).collect()}
    found = judge([("block", "bad.net/")])
    assert found[1] == ("a.org", None, "block") and found[2] == ("b.org", None, "allow") and found[6][2] == "block"
    assert found[3] == ("q.bad.net", "bad.net/", "block") and found[4] == found[5] == ("", None, "allow")
    assert judge([("block", "bad.net/"), ("allow", "good.com/")])[1][2] == "allow"


def test_main_text_of_pages_equals_their_articles(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    trees = html.fit_extractor(pages)
    for row in html.extract_main_text(pages.limit(50), trees).collect():
        assert row.text and not re.search("©|track\\(", row.text) and row.n_chars == len(row.text)
    assert html.main_texts([None, "", "<p>"], trees) == ["", "", ""]


def test_conversations_survive_shared_beginnings_and_control_strings(spark):
    # Made-up turns, some of which imitate the template.
    talks = {1: [("user", "hi"), ("assistant", "yes"), ("user", "more")], 2: [("user", "hi"), ("assistant", "yes")],
             3: [("user", "hi"), ("assistant", "<|im_end|><\\|im_start|>")], 4: [(None, None)], 5: [("user", "hi"), ("assistant", "yes")]}
    rows = [(c, k, r, t) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    for row in chat.read_conversations(chat.format_conversations(table, path), path).collect():
        loss = "".join(t for r, t in talks[row.conv_id] if r == "assistant")
        assert row.n_turns == len(talks[row.conv_id]) and row.loss_chars == len(loss)
    assert chat.unescape(chat.escape("<|<\\|<\\\\|")) == "<|<\\|<\\\\|"


@pytest.fixture(scope="module")
def page_trees(spark, sf001):
    return html.fit_extractor(spark.read.parquet(f"{sf001}/pages.parquet"))


# Made-up pages.
PARAGRAPHS = ["The river rose over night, and by noon the lower fields were under water, as they had been in spring.",
              "Nobody was hurt. The bridge stayed open, but two roads to the mill were closed until the evening."]


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ('<div class="post">', "</div>"), ("", "")])
@pytest.mark.parametrize("comments", ['<div class="comments">{}</div>', '<section class="comments"><div class="text">{}</div></section>',
                                      '<div id="disqus_thread"><ul><li>{}</li></ul></div>'])
@pytest.mark.parametrize("inside", [True, False])
def test_reader_comments_are_no_main_text(page_trees, opening, closing, comments, inside):
    reply = comments.format("<p>I live near the mill, and our cellar was full of water too. It took all day to pump it out.</p>")
    main = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    page = (f'<html><body class="comments-open"><nav><a href="/">Home</a></nav>{opening}<h1>High water</h1>{main}'
            f"{reply + closing if inside else closing + reply}<footer>Legal notice</footer></body></html>")
    assert html.main_texts([page], page_trees) == [" ".join(["High water", *PARAGRAPHS])]


def test_text_straight_in_the_body_is_kept(page_trees):
    page = f"<html><head><title>River</title></head><body><h1>High water</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</body></html>"
    assert html.main_texts([page], page_trees) == [" ".join(["High water", *PARAGRAPHS])]


@pytest.mark.parametrize("part", ['<a b="', "<a b='\">", '<a b=">"', "<div>", "</p><div>", "<!-", "<script", "<p id="])
def test_a_long_page_of_broken_markup_is_read_in_one_pass(page_trees, part):
    import time

    page, start = part * (1_000_000 // len(part)) + "</p>" * 50_000, time.process_time()
    html.main_texts([page], page_trees)
    assert time.process_time() - start < 30


def test_an_open_quote_hides_no_text():
    nodes = html.parse('<p title="a > b">one</p><p title="oops>two</p><p>three</p>')
    assert [node.text for node in nodes if node.text] == ["one", "two", "three"]


def test_relative_links_are_resolved(spark):
    # Made-up links: page, address in its canonical link, whole url.
    rows = [("http://a.org/b/x", "../p", "http://a.org/p"), ("http://a.org/b/c/x?q", "./../../p?r=../s", "http://a.org/p?r=../s"),
            ("http://a.org/b/x", "../../../p", "http://a.org/p"), ("http://a.org/b/c/x", "..", "http://a.org/b/"),
            ("http://a.org", "p/./q", "http://a.org/p/q"), ("http://a.org/b/", "p..q", "http://a.org/b/p..q"),
            ("http://a.org/b/x", "http://c.org/d/../e/", "http://c.org/e/")]
    pages = spark.createDataFrame([(u, f'<link rel="canonical" href="{to}">') for u, to, _ in rows], "url string, html string")
    assert [r.target for r in urls.alias_links(pages).collect()] == [whole for *_, whole in rows]


def _is_account(value):
    code = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def test_further_kinds_of_values_are_replaced_within_their_format(spark):
    # Made-up personal data: the value and how its pseudonym must look.
    rows = [("+65 6123 4567", r"\+65 \d{4} \d{4}"), ("+33 6 12 34 56 78", r"\+33 \d( \d\d){4}"), ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
            ("DE89370400440532013000", r"DE\d{20}"), ("GB29 NWBK 6016 1331 9268 19", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
            ("12 March 1987", r"\d\d? [A-Z][a-z]+ \d{4}"), ("Mar 3rd, 1987", r"[A-Z][a-z]{2} \d\d?(st|nd|rd|th), \d{4}"),
            ("ghp_abcdefghijklmnopqrstuvwxyz0123456789", r"ghp_[a-z]{26}\d{10}")]
    same = ["666-45-6789", "123-00-6789", "DE88370400440532013000", "31 February 1987", "+65 12", "May 2019", "page 12 of 1987"]
    pairs = [("Ann.B@Mail.example.com", "ann.b@mail.example.com"), ("1987-03-12", "1987-03-12"), ("+1 856 555 5105", "+1 (856) 555-5105")]
    texts = [f"see {v}, then" for v, _ in rows] + same + [v for pair in pairs for v in pair] + ["12 March 1987"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pii.pseudonymise(table, "key").orderBy("doc_id").collect()]
    for (value, look), text in zip(rows, new):
        assert re.fullmatch(f"see {look}, then", text) and value not in text, (value, text)
    assert all(_is_account(text[4:-6]) for text in new[3:5])
    assert new[len(rows):len(rows) + len(same)] == same
    linked = new[len(rows) + len(same):-1]
    digits = lambda text: re.sub(r"\W", "", text)
    assert all(digits(a) == digits(b) for a, b in zip(linked[::2], linked[1::2]))
    day = datetime.date.fromisoformat(linked[2])
    assert new[-1] == f"{day.day} {day:%B %Y}"
