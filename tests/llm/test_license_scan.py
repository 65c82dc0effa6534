"""The licence scan against a search through all words. The texts are made up."""

import random
import re

from netweave.llm import license_scan as scan
from netweave.llm.license_scan import NAMES, NOTICES, find_notices

SCHEMA = "doc_id long, text string, n_words long, found string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def direct(text, notices):
    """(label, start) of every place where a notice's only phrase stands."""
    have = words(text)
    return sorted((i, n.label) for n in notices for p in [words(n.text)]
                  for i in range(len(have)) if have[i:i + len(p)] == p)


def test_names_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    parts = ["MIT", "mit", "License", "license,", "GENERAL", "public", "Apache-License", "é", "general public license",
             "\n", "mit license", "x" * 300, "licensé", "2.0"]
    texts = [None, "", "...", "license", "MIT", "license mit", "mit license " * 5000]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in find_notices(docs, notices=[]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_words == len(words(text))
        assert sorted((f.word, f.label) for f in got[i].found) == direct(text, NAMES)
        assert all(f.name and f.share == 1 for f in got[i].found)


def test_notices_survive_edits_but_not_without_key_phrase(spark):
    bsd = next(n for n in NOTICES if n.label == "bsd")
    texts = [f"# Copyright 2020\n{n.text}. More text" for n in NOTICES]
    texts += [bsd.text.replace("Redistribution", "Distribution"), bsd.text.replace("binary", "object"), bsd.text[20:],
              "source and binary forms", "a plain text without any of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {f.label: f.share for f in r.found if not f.name} for r in find_notices(docs).collect()}
    for i, notice in enumerate(NOTICES):
        assert found[i] == {notice.label: 1.0}
    edited, without, cut, short, none = (found[len(NOTICES) + i] for i in range(5))
    assert 0.9 < edited["bsd"] < 1 and 0.8 < cut["bsd"] < 1
    assert not without and not short and not none


def test_the_rarest_words_are_looked_up():
    common = {int(w): 10 for w in scan._words("license licensed under the")}
    index = scan.Index(NOTICES, common)
    assert set(common).isdisjoint(index.tokens[index.notice == 0].tolist())


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], SCHEMA)).collect() == []
