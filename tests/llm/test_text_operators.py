"""Tokens, packing, quality, pages and quotes on small rows that the tests build."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import htmltext, licences, packing, quality, unigram
from martlake.llm.common import LONG_WORD
from martlake.llm.quotes import conversations, reply_links
from martlake.llm.wordids import word_ids

ODD_TEXTS = [
    "", " ", "  two  spaces ", "line\n\nbreaks\r\n", "ÀÉ ß ÿ ÷ Ŵ DON'T it's 12ab _a_ `x` ^_^", "日本語 😀 é ΟΔΟΣ İ",
    "x<|startoftext|>y <|endoftext|>", "tab\tand space\x1cend", "aaaa" * 50, "!!! ... ,$$$",
]


def test_word_lookup_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ODD_TEXTS:
        ids = np.frombuffer(word_ids().encode(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids, text


def test_unigram_finds_the_best_split_and_restores_texts():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = unigram.unigram(path)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # unigram, with the same scores
    for i, score in model.scores.items():
        proto.pieces[i].score = score
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    total = lambda ids: sum(model.scores.get(int(i), model.unknown_score) for i in ids)
    texts = [*ODD_TEXTS, "The international conference was held in Paris."]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert model.decode(ids) == text
        assert total(ids) == pytest.approx(total(reference.encode(text)), abs=1e-3)  # ties may be split otherwise
    words = ["▁international", "▁a", "▁straße", "▁conferenceconference"]
    assert model.split_many(words) == [np.array(model.split(w), np.int32).tobytes() for w in words]


def test_sequences_are_gapless_and_few():
    rng = np.random.default_rng(1)
    lengths = np.concatenate([rng.integers(1, 60, 3000), rng.integers(60, 101, 300), [100, 100, 1]])
    sequence, offset = packing.fill_sequences(lengths, 100)
    order = np.lexsort((offset, sequence))
    after = 0
    for i, s in zip(order, np.diff(sequence[order], prepend=-1), strict=True):
        after = 0 if s else after
        assert offset[i] == after
        after += lengths[i]
        assert after <= 100
    assert sequence.max() + 1 <= -(-lengths.sum() // 100) + 2


def test_packing_of_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a"), (2, None), (3, ""), (4, "word " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("piece", F.lit("clash"))
    pieces = packing.token_pieces(docs, capacity=16, keep_ids=True)
    got = pieces.collect()
    assert [r.length for r in got if r.doc_id in (2, 3)] == [1, 1]
    assert [(r.piece, r.start, r.length) for r in got if r.doc_id == 4] == [(0, 0, 16), (1, 16, 16), (2, 32, 16), (3, 48, 3)]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in got)
    packed = packing.pack(pieces, 16).collect()
    assert len(packed) == len(got) and max(r.offset + r.length for r in packed) <= 16
    assert packing.packed_documents(spark, docs.limit(0)).count() == 0


def test_quality_is_learned_and_odd_rows_are_scored(spark):
    good = ["the cat sat on a mat and looked at the %d birds", "we went to the market to buy %d pears for them"]
    bad = ["BUY!! NOW!! %d!! CHEAP!! PILLS!!", "spam spam spam spam spam %d"]
    rows = [(i, (bad if i % 3 == 0 else good)[i % 2] % i) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (601, ""), (602, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = quality.with_score(docs.withColumn("score", F.lit("clash")), model).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    apart = [r for r in scored if r.doc_id is not None and r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in apart]) > 0.97
    assert quality.with_score(docs, model, least=0.5).columns == ["doc_id", "text", "score"]
    unlabelled = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.with_score(docs, unlabelled).collect()} == {0.5}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="menu-open"><header><h1>Site</h1></header>
<nav><ul><li><a href=/a>Home</a></li></ul></nav><div id="cookie-notice">We use cookies to make this site work for you</div>
<article><header><h1>Title</h1></header><p>Fish &amp; <b>chi</b>ps&nbsp;cost 3 &lt; 4<br>pounds<p>Yes.
<aside>Read on about other things</aside><script>var a = "</p>";</script><!-- <p>no</p> --></article>
<section class="comments"><p>I liked this piece very much, thank you for writing it</p></section><footer>(c) us</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "<p><b"), (None, "u", "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = htmltext.extract_text(pages).collect()
    assert got[0].text == "Title Fish & chips cost 3 < 4 pounds Yes."
    assert [r.text for r in got[1:]] == ["", "", "", ""] and got[0].n_chars == len(got[0].text)


def test_replies_are_ordered_and_lose_their_quotes(spark):
    # Mails made up for this test.
    rows = [
        ("box", 1, "Shall we meet on Monday?\nAt noon?"),
        ("box", 2, "Monday is fine.\nOn Sunday they wrote:\n> Shall we  meet on Monday?\n> At noon?"),
        ("box", 3, "> Monday is fine.\n>> Shall we meet on Monday?\nSee you then."),
        ("box", 4, "Another matter."),
        ("other", 2, "> Shall we meet on Monday?\nNot my mailbox."),
        (None, None, None),
        ("box", 4, "Another matter."),
    ]
    mails = spark.createDataFrame(rows, "mailbox string, sent int, text string").withColumn("role", F.lit("user"))
    got = {(r.mailbox, r.sent): r for r in conversations(mails.withColumn("depth", F.lit("clash"))).collect()}
    first = got["box", 1].message
    assert [got["box", i].depth for i in (1, 2, 3)] == [0, 1, 2]
    assert {got["box", i].conversation for i in (1, 2, 3)} == {first}
    assert got["box", 2].text == "Monday is fine." and got["box", 3].text == "See you then."
    assert got["box", 3].quotes == 2 and got["other", 2].depth == 0 and got[None, None].text == ""
    assert conversations(mails.limit(0)).count() == 0


MIT = """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def test_original_licence_texts_are_found_wrapped_and_unwrapped(spark):
    texts = {
        "MIT": MIT, "BSD": BSD, "GPL-3.0": GPL, "GPL-2.0": GPL.replace(": you", "; you").replace(", either version 3", "; either version 2"),
        "LGPL-2.1": GPL.replace("General", "Lesser General").replace("version 3", "version 2.1"),
        "AGPL-3.0": GPL.replace("General", "Affero General"), "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby"
        " granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this.",
    }
    rows = [(name + end, text.replace("\n", end)) for name, text in texts.items() for end in ("\n", "\r\n", " ")]
    rows += [("none", "They said that it was released under the MIT License by someone."), ("none", None)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.times) for r in found) == sorted(
        (name + end, name, 1) for name in texts for end in ("\n", "\r\n", " ")
    )


def test_replies_go_to_the_latest_message_and_past_missing_ones(spark):
    # Mails made up for this test.
    rows = [
        (1, "Is the hall free?"),
        (2, "Thanks!\n> Is the hall free?"),
        (3, "Who brings the cake?"),
        (4, "Thanks!\n> Who brings the cake?"),
        (5, "You are welcome.\n> Thanks!\n>> Who brings the cake?"),
        (6, "I do.\n> A mail that is missing here.\n>> Who brings the cake?"),
        (7, "Thanks!\nSee you at the hall.\nBring a friend."),
        (8, "Thanks!"),
        (9, "Gladly.\n> Thanks!\n> See you at the hall."),
    ]
    mails = spark.createDataFrame(rows, "sent int, text string").withColumn("mailbox", F.lit("box")).withColumn("role", F.lit("user"))
    got = conversations(mails).collect()
    sent = {r.message: r.sent for r in got}
    assert {r.sent: sent.get(r.replies_to) for r in got} == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 3, 7: None, 8: None, 9: 7}


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "form id=aspnetForm method=post"])
def test_wrappers_of_the_whole_page_are_no_asides(wrapper):
    # Story and comments made up for this test.
    story = "The river rose again in the night and by morning the lower road was under water"
    comments = "<div class=comments><p>" + "I saw it too and it was worse than last year. " * 9 + "</p></div>"
    page = f"<body><{wrapper}><ul><li><a href=/>Home</a></li></ul><p>{story}</p><p>{story}</p>{comments}</{wrapper.split()[0]}></body>"
    assert htmltext.main_text(page, htmltext.train_tree(htmltext.LABELLED)) == f"{story} {story}"


STORY = "The river rose again in the night and by morning the lower road was under water"
OTHER = "<p>Subscribe now to get our ten best stories each and every week</p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article class='post comments-open'><p>{STORY}</p><p>{STORY}</p></article>{OTHER}", f"{STORY} {STORY}"),
        (f"<article><p class=related>More on rivers<p>{STORY}<p>{STORY}</article>", f"{STORY} {STORY}"),
        (f"<ul><li class=share>Share<li>{STORY}<li>{STORY}</ul>", f"{STORY} {STORY}"),
        (f"<article><ul><li class=share>Share<ul><li>this</ul>now<li>{STORY}</ul></article>", STORY),
        (f"<article><p>{STORY} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> metres</article>", f"{STORY} x=2 metres"),
        (f"<article><p>{STORY}</article><script>var story = '{STORY}';", STORY),
        (f"<h1>River</h1><p>{STORY}</p><p>{STORY}</p><div class=comments><article>{STORY * 9}</article></div>", f"River {STORY} {STORY}"),
        (f"<div class=content><p>{STORY}</p><p>{STORY}</p></div><div id=sideBar class=sidebar>{STORY}</div>", f"{STORY} {STORY}"),
        (f"<article>{f'<p>{STORY}</p>' * 20_000}</article>", " ".join([STORY] * 20_000)),
    ],
)
def test_main_text_of_plain_and_broken_pages(page, text):
    """The stories and comments are made up for this test."""
    assert htmltext.main_text(page, htmltext.train_tree(htmltext.LABELLED)) == text


def test_no_pages_give_no_texts(spark):
    assert htmltext.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_message_never_answers_itself_however_many_tasks_hold_a_passage(spark):
    # Mails made up for this test: each one says what it also quotes.
    rows = [("box", i, "Yes, please.\n> Yes, please.") for i in range(2000)]
    mails = spark.createDataFrame(rows, "mailbox string, sent int, text string").withColumn("role", F.lit("user"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = reply_links(mails).select("sent", "message", "replies_to").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    sent = {r.message: r.sent for r in links}
    assert {r.sent: sent.get(r.replies_to) for r in links} == {i: i - 1 if i else None for i in range(2000)}


def test_licences_stand_behind_any_number_of_marks(spark):
    texts = [
        (name, mark * count + "Released under the MIT License" + mark * count + end)
        for count in (0, 39, 41, 100_000)
        for name, mark in (("blanks", " "), ("stars", "*"), ("semicolons", "; "))
        for end in ("", "\n")
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(found) == len(texts) and {(r.licence, r.times) for r in found} == {("MIT", 1)}


def test_tokens_of_odd_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a"), (2, None), (3, ""), (4, "日本語" * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    got = unigram.encode_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_ids > 0, r.restored) for r in got) == [
        (0, True, True), (1, True, True), (1, True, True), (2, False, True), (3, False, True), (4, True, True),
    ]
    assert unigram.encode_documents(docs.limit(0)).count() == 0


def test_lookups_forget_very_long_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [f"short {'日本語' * 500}{i} word" for i in range(20)]
    pieces, tokens = unigram.unigram(path), word_ids()
    for text, ids in zip(texts, pieces.encode(texts), strict=True):
        assert pieces.decode(ids) == text and len(tokens.encode(text)) > 2000
    assert max(map(len, pieces._words)) <= LONG_WORD and max(map(len, tokens)) <= LONG_WORD
    assert max(map(len, quality._codes), default=0) <= LONG_WORD
